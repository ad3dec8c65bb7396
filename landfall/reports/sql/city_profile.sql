-- needs: city_figures, city_rows
WITH sizes AS (
    SELECT city, state_code, race, max(people) AS size
    FROM city_rows
    WHERE race IS NOT NULL AND people IS NOT NULL
    GROUP BY ALL
)
SELECT city_figures.*, if(population > 0, foreign_born / population, NULL) AS foreign_born_share,
    count(race)::INT AS races, first(race ORDER BY size DESC, race) AS largest_race,
    max(size) AS largest_race_count
FROM city_figures LEFT JOIN sizes USING (city, state_code)
GROUP BY ALL
