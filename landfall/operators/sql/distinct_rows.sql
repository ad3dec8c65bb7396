-- needs: airport_rows
SELECT DISTINCT * FROM airport_rows
