-- needs: temperature_rows
SELECT lowered AS country,
    coalesce(lowered IN ('usa', 'us', 'united states of america', 'united states'), false) AS is_us,
    count(*) AS row_count, count(DISTINCT spelling) AS spellings
FROM (SELECT "Country" AS spelling, lower("Country") AS lowered FROM temperature_rows)
GROUP BY lowered
