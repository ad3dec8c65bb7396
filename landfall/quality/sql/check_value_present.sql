-- needs: distinct_temperatures
SELECT count(*) AS row_count, count(*) FILTER (is_us) AS matching_rows,
    count(DISTINCT "City") FILTER (is_us) AS matching_cities, matching_rows > 0 AS passed
FROM (
    SELECT *,
        lower("Country") IN ('usa', 'us', 'united states of america', 'united states') AS is_us
    FROM distinct_temperatures
)
