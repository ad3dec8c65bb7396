WITH cells AS (
    SELECT 'arrivals_raw' AS table_name, *
    FROM (SELECT nullif(COLUMNS(*)::TEXT, 'nan') FROM arrivals_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'demographics_raw', *
    FROM demographics_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airports_raw', *
    FROM airports_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'temperature_raw', *
    FROM temperature_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(present) AS missing,
    missing / row_count AS missing_share, count(DISTINCT present) AS distinct_values,
    (max(length(present)) FILTER (column_name NOT IN (
        'cicid', 'i94yr', 'i94mon', 'i94cit', 'i94res', 'arrdate', 'i94mode', 'depdate', 'i94bir',
        'i94visa', 'count', 'biryear', 'admnnum'
    )))::INT AS max_length
FROM (SELECT *, if(trim(value, e' \t\r\n') <> '', value, NULL) AS present FROM cells)
GROUP BY table_name, column_name
