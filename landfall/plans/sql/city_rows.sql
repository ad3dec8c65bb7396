-- The demographics of identifiable cities, with their figures as numbers.
SELECT lower(trim(city, e' \t\r\n')) AS city, state_code, nullif(race, '') AS race,
    try_cast(regexp_extract(male_population, '^\s*(-?\d{1,15})\s*$', 1) AS BIGINT) AS male,
    try_cast(regexp_extract(female_population, '^\s*(-?\d{1,15})\s*$', 1) AS BIGINT) AS female,
    try_cast(regexp_extract(foreign_born, '^\s*(-?\d{1,15})\s*$', 1) AS BIGINT) AS foreign_born,
    try_cast(regexp_extract(number_of_veterans, '^\s*(-?\d{1,15})\s*$', 1) AS BIGINT) AS veterans,
    try_cast(regexp_extract(race_count, '^\s*(-?\d{1,15})\s*$', 1) AS BIGINT) AS people,
    try_cast(regexp_extract(median_age, '^\s*(-?\d{1,15}(\.\d+)?)\s*$', 1) AS DOUBLE) AS median_age,
    try_cast(regexp_extract(average_household_size, '^\s*(-?\d{1,15}(\.\d+)?)\s*$', 1) AS DOUBLE)
        AS household_size
FROM demographics_raw AS source
WHERE source.city <> '' AND state_code <> ''
