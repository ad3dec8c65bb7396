-- needs: airport_rows
SELECT *
FROM airport_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY ident
    ORDER BY type, name, elevation_ft, continent, iso_country, gps_code, iata_code, local_code,
        coordinates
)
