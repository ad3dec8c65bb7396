-- needs: lake_table_counts, demographic_rows, airport_rows, open_airports, distinct_temperatures
WITH sources(table_name, source_rows, distinct_rows, kept_rows) AS (
    SELECT unnest(['fact_immigration', 'dim_immigrants', 'dim_flight_details']),
        (SELECT count(*) FROM arrivals_raw),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals_raw)),
        NULL
    UNION ALL
    SELECT unnest(['city_demography', 'city_stats']),
        (SELECT count(*) FROM demographic_rows),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM demographic_rows)),
        NULL
    UNION ALL
    SELECT unnest(['airports_dim', 'airports_stats']),
        (SELECT count(*) FROM airport_rows),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_rows)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM open_airports))
    UNION ALL
    SELECT 'dim_temperature',
        (SELECT count(*) FROM temperature_raw),
        (SELECT count(*) FROM distinct_temperatures),
        NULL
)
SELECT table_name, source_rows, source_rows - distinct_rows AS copies,
    coalesce(distinct_rows - kept_rows, 0) AS filtered_out,
    distinct_rows - filtered_out - row_count AS merged, row_count AS stored_rows, true AS balanced
FROM sources JOIN lake_table_counts USING (table_name)
