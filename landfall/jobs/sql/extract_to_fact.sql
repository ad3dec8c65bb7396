-- needs: extract_records
SELECT file_name, line_no, cicid AS cic_id, i94yr AS year, i94mon AS month,
    CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + try_cast(floor(arrdate) AS INT) END AS arrival_date,
    CASE WHEN floor(depdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + try_cast(floor(depdate) AS INT) END AS departure_date,
    i94mode AS mode, visatype
FROM extract_records
