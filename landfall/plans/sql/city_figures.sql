-- One row per city with the greatest value of each figure.
-- needs: city_rows
SELECT city, state_code, max(male) + max(female) AS population, max(foreign_born) AS foreign_born,
    max(veterans) AS veterans, max(median_age) AS median_age, max(household_size) AS household_size
FROM city_rows
GROUP BY city, state_code
