-- How often the key values of raw and built tables occur.
-- needs: fact_immigration, dim_immigrants, dim_flight_details, dim_countries, dim_cities
-- needs: open_airports, airports_dim, airports_stats
WITH per_key(table_name, n) AS (
    SELECT 'arrivals_raw', count(*) FROM arrivals_raw GROUP BY cicid
    UNION ALL SELECT 'fact_immigration', count(*) FROM fact_immigration GROUP BY cic_id
    UNION ALL SELECT 'dim_immigrants', count(*) FROM dim_immigrants GROUP BY cic_id
    UNION ALL SELECT 'dim_flight_details', count(*) FROM dim_flight_details GROUP BY cic_id
    UNION ALL SELECT 'dim_countries', count(*) FROM dim_countries GROUP BY code
    UNION ALL SELECT 'dim_cities', count(*) FROM dim_cities GROUP BY code
    UNION ALL SELECT 'filtered', count(*) FROM (SELECT DISTINCT * FROM open_airports) GROUP BY ident
    UNION ALL SELECT 'airports_dim', count(*) FROM airports_dim GROUP BY ident
    UNION ALL SELECT 'airports_stats', count(*) FROM airports_stats GROUP BY ident
    UNION ALL SELECT unnest([
        'arrivals_raw', 'fact_immigration', 'dim_immigrants', 'dim_flight_details',
        'dim_countries', 'dim_cities', 'filtered', 'airports_dim', 'airports_stats'
    ]), 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 0) AS key_count,
    count(*) FILTER (n > 1) AS repeated_keys, max(n) AS max_rows_per_key
FROM per_key
GROUP BY table_name
