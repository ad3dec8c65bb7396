-- The mean temperature of each site in each month.
-- needs: valid_readings
SELECT city, country, latitude, longitude, date_trunc('month', day)::DATE AS month_start,
    avg(temperature) AS temperature
FROM valid_readings
GROUP BY ALL
