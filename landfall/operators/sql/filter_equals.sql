-- needs: airport_rows
SELECT * FROM airport_rows WHERE iso_country = 'US'
