-- needs: demographic_rows
SELECT * FROM demographic_rows
