-- needs: site_months
SELECT city, country, latitude, longitude, (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
    (resumed - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', month_start, resumed) - 1)::INT AS months
FROM (
    SELECT *,
        lead(month_start) OVER (
            PARTITION BY city, country, latitude, longitude ORDER BY month_start
        ) AS resumed
    FROM site_months
)
WHERE months > 0
