-- The distinct temperature rows with a real date and a numeric temperature.
-- needs: distinct_temperatures
SELECT "City" AS city, "Country" AS country, latitude, longitude,
    CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND obs_date[1:4] <> '0000'
        THEN try_cast(obs_date AS DATE) END AS day,
    try_cast(regexp_extract(avg_temp, '^\s*(-?\d{1,15}(\.\d+)?)\s*$', 1) AS DOUBLE) AS temperature
FROM distinct_temperatures
WHERE day IS NOT NULL AND temperature IS NOT NULL
