-- needs: fact_immigration, dim_immigrants, dim_flight_details, numeric_countries, dim_cities
WITH children(relation, value, has_parent) AS (
    SELECT 'immigrant_fact', cic_id::TEXT, cic_id IN (SELECT cic_id FROM fact_immigration)
    FROM dim_immigrants
    UNION ALL
    SELECT 'flight_fact', cic_id::TEXT, cic_id IN (SELECT cic_id FROM fact_immigration)
    FROM dim_flight_details
    UNION ALL
    SELECT 'residence', res::TEXT, res IN (SELECT res FROM numeric_countries) FROM dim_immigrants
    UNION ALL
    SELECT 'birth_country', cit::TEXT, cit IN (SELECT res FROM numeric_countries)
    FROM dim_immigrants
    UNION ALL
    SELECT 'port', i94port, i94port IN (SELECT code FROM dim_cities) FROM arrivals_raw
), judged AS (
    SELECT *, value IS NULL AS is_null, value IS NOT NULL AND has_parent IS NOT TRUE AS is_orphan
    FROM children
)
SELECT relation, count(is_null) AS child_rows, count(*) FILTER (is_null) AS null_rows,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT value) FILTER (is_orphan) AS orphan_values, orphan_rows = 0 AS passed
FROM unnest(['immigrant_fact', 'flight_fact', 'residence', 'birth_country', 'port']) r(relation)
LEFT JOIN judged USING (relation)
GROUP BY relation
