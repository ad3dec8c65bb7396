-- needs: fact_immigration, dim_immigrants, numeric_countries
SELECT cic_id, year, month, arrival_date, visatype, res, age, gender, address, country
FROM fact_immigration JOIN dim_immigrants USING (cic_id) JOIN numeric_countries USING (res)
