-- needs: latest_records
WITH RECURSIVE numbers AS (
    SELECT cicid, 'a' || admnnum AS number
    FROM latest_records
    WHERE admnnum > 0 AND isfinite(admnnum)
    UNION ALL
    SELECT cicid, 'r' || trim(insnum, e' \t\r\n') AS number FROM latest_records WHERE number <> 'r'
), links AS (
    SELECT DISTINCT a.cicid AS a, b.cicid AS b FROM numbers a JOIN numbers b USING (number)
), reachable(cicid, other) AS (
    SELECT cicid, cicid FROM latest_records
    UNION
    SELECT cicid, b FROM reachable JOIN links ON a = other
)
SELECT cicid AS cic_id, traveller_id, count(*) OVER traveller AS trips,
    min(arrived) OVER traveller AS first_arrival
FROM latest_records
JOIN (SELECT cicid, min(other) AS traveller_id FROM reachable GROUP BY cicid) USING (cicid)
WINDOW traveller AS (PARTITION BY traveller_id)
