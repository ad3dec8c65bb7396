-- needs: demographic_rows
SELECT DISTINCT * EXCLUDE ("Median Age", "Average Household Size", "Count") FROM demographic_rows
