-- Readings, sites and temperatures per country and year.
-- needs: valid_readings
SELECT country, year(day)::INT AS year, count(*) AS readings,
    count(DISTINCT (city, latitude, longitude)) AS sites, min(temperature) AS min_temp,
    max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM valid_readings
GROUP BY ALL
