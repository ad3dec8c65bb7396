-- needs: fact_immigration
SELECT month, year, count(cic_id) AS number_of_arrivals
FROM fact_immigration
WHERE NOT isnan(month) AND NOT isnan(year)
GROUP BY ALL
