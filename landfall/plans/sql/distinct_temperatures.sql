-- The lake's temperature table.
-- needs: temperature_rows
SELECT DISTINCT * FROM temperature_rows
