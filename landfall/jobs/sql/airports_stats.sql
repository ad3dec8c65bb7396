-- needs: open_airports
SELECT DISTINCT ident, elevation_ft, coordinates FROM open_airports
