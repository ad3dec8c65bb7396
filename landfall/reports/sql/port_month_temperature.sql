-- needs: named_arrivals, dim_cities, domestic_site_months
WITH traffic AS (
    SELECT code AS port, month_start, city AS port_city, count(*) AS arrivals
    FROM named_arrivals JOIN dim_cities ON code = i94port
    WHERE month_start IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, count(*) FILTER (s.month_start = t.month_start) AS sites,
    avg(s.temperature) FILTER (s.month_start = t.month_start) AS temperature,
    avg(s.temperature) AS normal
FROM traffic t
LEFT JOIN domestic_site_months s
    ON folded_city = lower(trim(port_city, e' \t\r\n'))
    AND month(s.month_start) = month(t.month_start)
GROUP BY ALL
