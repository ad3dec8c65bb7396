-- needs: latest_records, open_airports
WITH traffic AS (
    SELECT i94port AS port, year(arrived)::INT AS year, count(*) AS arrivals,
        count(DISTINCT airline) AS airlines
    FROM latest_records
    WHERE i94mode = 1 AND i94port IS NOT NULL AND arrived IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT iata_code, count(DISTINCT ident) OVER (PARTITION BY iata_code) AS n, ident, name, type
    FROM open_airports
    WHERE ident IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY ident, name, type) = 1
)
SELECT traffic.*, coalesce(n, 0) AS airports, ident, name, type
FROM traffic LEFT JOIN candidates ON iata_code = port
