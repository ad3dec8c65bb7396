-- needs: demographic_rows
SELECT DISTINCT "City", "State Code", "Median Age", "Average Household Size", "Count"
FROM demographic_rows
