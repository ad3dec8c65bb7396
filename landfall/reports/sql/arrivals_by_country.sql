-- needs: fact_immigration, dim_immigrants, numeric_countries
SELECT year, month, country, count(*) AS number_of_arrivals
FROM fact_immigration
LEFT JOIN dim_immigrants USING (cic_id)
LEFT JOIN numeric_countries USING (res)
GROUP BY ALL
