-- Every arrival record with its four dates.
SELECT *,
    CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + try_cast(floor(arrdate) AS INT) END AS arrived,
    CASE WHEN floor(depdate) BETWEEN -715509 AND 2936549
        THEN DATE '1960-01-01' + try_cast(floor(depdate) AS INT) END AS departed,
    CASE WHEN regexp_full_match(dtadfile, '\d{8}') AND dtadfile[1:4] <> '0000'
        THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS logged,
    CASE WHEN regexp_full_match(dtaddto, '\d{8}') AND dtaddto[5:8] <> '0000'
        THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS until_date
FROM arrivals_raw
