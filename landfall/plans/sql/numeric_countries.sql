-- The country lookup with its codes read as numbers.
-- needs: dim_countries
SELECT try_cast(regexp_extract(code, '^\s*(-?\d{1,15}(\.\d+)?)\s*$', 1) AS DOUBLE) AS res, country
FROM dim_countries
