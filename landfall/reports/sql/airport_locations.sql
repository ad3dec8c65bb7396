-- needs: placed_airports
SELECT ident, name,
    try_cast(regexp_extract(a.elevation_ft, '^\s*(-?\d{1,15})\s*$', 1) AS BIGINT) AS elevation_ft,
    lon AS longitude, lat AS latitude, count(*) OVER (PARTITION BY ident) AS versions
FROM (SELECT DISTINCT * FROM placed_airports) a
WHERE iso_country = 'US' AND type <> 'closed' AND ident IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ident ORDER BY lon IS NULL, coordinates, a.elevation_ft, name
)
