-- needs: named_arrivals
WITH monthly AS (
    SELECT month_start, country, count(*) AS arrivals,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM named_arrivals
    WHERE month_start IS NOT NULL
    GROUP BY month_start, country
)
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY arrivals DESC, country))::INT AS place,
    country, arrivals, share
FROM monthly
WHERE country IS NOT NULL
QUALIFY place <= 10
