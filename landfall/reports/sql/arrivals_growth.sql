-- needs: named_arrivals
WITH monthly AS (
    SELECT country, month_start, count(*) AS arrivals
    FROM named_arrivals
    WHERE country IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, coalesce(m.arrivals, 0) AS previous_month, coalesce(y.arrivals, 0) AS previous_year,
    (now.arrivals - m.arrivals) / m.arrivals AS month_growth,
    (now.arrivals - y.arrivals) / y.arrivals AS year_growth
FROM monthly now
LEFT JOIN monthly m
    ON m.country = now.country AND m.month_start + INTERVAL 1 MONTH = now.month_start
LEFT JOIN monthly y
    ON y.country = now.country AND y.month_start + INTERVAL 1 YEAR = now.month_start
