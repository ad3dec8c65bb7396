-- needs: key_counts
SELECT * EXCLUDE (key_count), repeated_keys = 0 AS passed
FROM key_counts
WHERE table_name NOT IN ('dim_countries', 'dim_cities', 'filtered')
