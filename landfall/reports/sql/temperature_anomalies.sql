-- needs: site_months
SELECT *, avg(temperature) OVER same_month AS normal, (count(*) OVER same_month)::INT AS years
FROM site_months
WINDOW same_month AS (PARTITION BY city, country, latitude, longitude, month(month_start))
QUALIFY years >= 5 AND abs(temperature - normal) > 5
