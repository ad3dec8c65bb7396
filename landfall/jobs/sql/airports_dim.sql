-- needs: open_airports
SELECT DISTINCT ident, type, name, continent, gps_code, iata_code, local_code, iso_country
FROM open_airports
