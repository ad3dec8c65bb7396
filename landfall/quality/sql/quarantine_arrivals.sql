-- needs: dated_records, country_names, dim_cities
SELECT cicid AS cic_id, dtadfile AS date_logged,
    concat_ws(
        ',',
        CASE WHEN cicid IS NULL OR isnan(cicid) THEN 'no_id' END,
        CASE WHEN arrived IS NULL THEN 'no_arrival_date'
            WHEN i94yr IS DISTINCT FROM year(arrived) OR i94mon IS DISTINCT FROM month(arrived)
            THEN 'wrong_period' END,
        CASE WHEN departed < arrived THEN 'left_before_arrival' END,
        CASE WHEN i94bir NOT BETWEEN 0 AND 120 THEN 'bad_age' END,
        CASE WHEN country IS NULL THEN 'unknown_residence' END,
        CASE WHEN code IS NULL THEN 'unknown_port' END
    ) AS reasons
FROM dated_records
LEFT JOIN country_names ON country_code = i94res
LEFT JOIN dim_cities ON code = i94port
WHERE reasons <> ''
