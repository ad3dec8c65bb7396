-- needs: dated_records
WITH first_logged AS (
    SELECT *, logged - arrived AS delay
    FROM dated_records
    WHERE cicid IS NOT NULL AND arrived IS NOT NULL AND logged IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY logged, arrived, i94port) = 1
)
SELECT i94port AS port, date_trunc('month', arrived)::DATE AS month_start, count(*) AS arrivals,
    count(*) FILTER (delay <= 0) AS on_time, count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week,
    count(*) FILTER (delay > 7) AS later, max(delay)::INT AS max_delay,
    count(*) FILTER (logged > last_day(arrived)) AS missed_month_end
FROM first_logged
GROUP BY ALL
