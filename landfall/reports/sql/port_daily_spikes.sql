-- needs: latest_records
WITH daily AS (
    SELECT i94port AS port, arrived AS arrival_date, count(*) AS arrivals
    FROM latest_records
    WHERE i94port IS NOT NULL AND arrived IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(before.arrivals), 0) AS earlier,
        today.arrival_date - (SELECT min(arrival_date) FROM daily) >= 28 AS has_history
    FROM daily today
    LEFT JOIN daily before
        ON before.port = today.port AND today.arrival_date - before.arrival_date BETWEEN 1 AND 28
    GROUP BY today.port, today.arrival_date, today.arrivals
)
SELECT port, arrival_date, arrivals, if(has_history, earlier / 28, NULL) AS baseline,
    has_history AND arrivals >= 10 AND 28 * arrivals > 3 * earlier AS is_spike
FROM compared
