-- needs: named_arrivals, site_months
WITH travel AS (
    SELECT lower(trim(country, e' \t\r\n')) AS home, month_start, count(*) AS n
    FROM named_arrivals
    GROUP BY ALL
), weather AS (
    SELECT lower(trim(country, e' \t\r\n')) AS home, month_start, avg(temperature) AS mean
    FROM site_months
    GROUP BY ALL
)
SELECT home AS country, count(*)::INT AS months, sum(n)::BIGINT AS arrivals, avg(mean) AS mean_temp,
    if(min(n) < max(n) AND min(mean) < max(mean), corr(n, mean), NULL) AS correlation
FROM travel JOIN weather USING (home, month_start)
GROUP BY home
HAVING count(*) >= 6
