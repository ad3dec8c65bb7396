-- The temperatures as their CSV file gives them.
SELECT nullif(COLUMNS(*), '')
FROM (SELECT * RENAME (city AS "City", country AS "Country") FROM temperature_raw)
