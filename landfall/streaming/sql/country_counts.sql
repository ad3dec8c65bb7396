-- The distinct arrival ids per period and country of residence.
-- needs: country_names
SELECT i94yr AS year, i94mon AS month, country, count(DISTINCT cicid) AS number_of_arrivals
FROM arrivals_raw LEFT JOIN country_names ON country_code = i94res
WHERE cicid IS NOT NULL
GROUP BY ALL
