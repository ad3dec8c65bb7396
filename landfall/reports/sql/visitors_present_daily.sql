-- needs: latest_records
WITH stays AS (
    SELECT i94addr AS state, arrived AS first_day,
        least(departed, (SELECT max(arrived) + 1 FROM latest_records)) - arrived AS days
    FROM latest_records
    WHERE arrived IS NOT NULL
)
SELECT state, first_day + night::INT AS day, count(*) AS present,
    count(*) FILTER (night = 0) AS arrived
FROM (SELECT *, unnest(range(days)) AS night FROM stays)
GROUP BY ALL
