-- needs: demographic_rows
SELECT * EXCLUDE ("Median Age", "Average Household Size", "Count") FROM demographic_rows
