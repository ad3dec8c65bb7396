-- needs: site_months
WITH complete_years AS (
    SELECT city, country, latitude, longitude, year(month_start) AS year, avg(temperature) AS mean
    FROM site_months
    GROUP BY ALL
    HAVING count(*) = 12
)
SELECT city, country, latitude, longitude, count(*)::INT AS years, min(year)::INT AS first_year,
    max(year)::INT AS last_year, avg(mean) AS mean_temp,
    10 * regr_slope(mean, year) AS trend_per_decade
FROM complete_years
GROUP BY ALL
HAVING count(*) >= 5
