-- needs: placed_airports
WITH RECURSIVE links AS (
    SELECT DISTINCT a.ident AS a, b.ident AS b
    FROM placed_airports a JOIN placed_airports b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE a.ident <> b.ident AND 0.5 >= 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
    )))
), reachable(ident, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT ident, b FROM reachable JOIN links ON a = other
)
SELECT ident, min(other) AS cluster_ident, count(*) AS cluster_size FROM reachable GROUP BY ident
