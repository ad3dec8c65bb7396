-- needs: dim_immigrants, numeric_countries
SELECT cic_id, res, country FROM dim_immigrants LEFT JOIN numeric_countries USING (res)
