-- needs: latest_records, city_figures
WITH bound_for AS (
    SELECT i94addr AS state_code, count(*) AS n
    FROM latest_records
    WHERE i94addr IS NOT NULL
    GROUP BY ALL
), residents AS (
    SELECT state_code, count(*) AS places, sum(population) FILTER (population > 0) AS people,
        sum(foreign_born) FILTER (population > 0)
            / sum(population) FILTER (population > 0 AND foreign_born IS NOT NULL) AS share
    FROM city_figures
    GROUP BY ALL
)
SELECT state_code, coalesce(n, 0) AS arrivals, coalesce(places, 0) AS cities,
    people::BIGINT AS population, share AS foreign_born_share,
    100000 * coalesce(n, 0) / people AS arrivals_per_100k
FROM bound_for FULL JOIN residents USING (state_code)
