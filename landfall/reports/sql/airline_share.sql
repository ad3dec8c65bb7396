-- needs: latest_records
WITH carriers AS (
    SELECT i94port AS port, airline, count(*) AS passengers,
        count(DISTINCT arrived::TEXT || nullif(ltrim(trim(fltno, e' \t\r\n'), '0'), '')) AS flights,
        count(*) / sum(count(*)) OVER (PARTITION BY i94port) AS share
    FROM latest_records
    WHERE i94mode = 1 AND i94port IS NOT NULL AND airline IS NOT NULL
    GROUP BY i94port, airline
)
SELECT *, sum(share * share) OVER (PARTITION BY port) AS concentration FROM carriers
