-- needs: temperature_rows
SELECT DISTINCT "Country" AS spelling, lower("Country") AS lowered,
    lower(trim("Country", e' \t\r\n')) AS folded
FROM temperature_rows
