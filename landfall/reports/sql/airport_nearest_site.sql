-- needs: placed_airports, temperature_rows
WITH fields AS (
    SELECT DISTINCT ident, coordinates, lon, lat
    FROM placed_airports
    WHERE iso_country = 'US' AND type <> 'closed' AND ident IS NOT NULL AND lon IS NOT NULL
), stations AS (
    SELECT DISTINCT "City" AS site_city, "Country" AS site_country, latitude AS site_latitude,
        longitude AS site_longitude,
        try_cast(regexp_extract(latitude, '^\s*(\d{1,15}(\.\d+)?)\s*[NS]$', 1) AS DOUBLE)
            * if(ends_with(latitude, 'S'), -1, 1) AS y,
        try_cast(regexp_extract(longitude, '^\s*(\d{1,15}(\.\d+)?)\s*[EW]$', 1) AS DOUBLE)
            * if(ends_with(longitude, 'W'), -1, 1) AS x
    FROM temperature_rows
    WHERE abs(y) <= 90 AND abs(x) <= 180
), nearest AS (
    SELECT ident, coordinates, site_city, site_country, site_latitude, site_longitude,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(y - lat) / 2), 2)
            + cos(radians(y)) * cos(radians(lat)) * pow(sin(radians(x - lon) / 2), 2)
        ))) AS distance_km
    FROM fields JOIN stations ON y BETWEEN lat - 1 AND lat + 1
    WHERE distance_km <= 100
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ident, coordinates
        ORDER BY distance_km, site_city, site_country, site_latitude, site_longitude
    )
)
SELECT * EXCLUDE (lon, lat) FROM fields LEFT JOIN nearest USING (ident, coordinates)
