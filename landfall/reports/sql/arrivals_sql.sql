-- needs: join_inner_star
SELECT year, month, country, count(*) AS number_of_arrivals FROM join_inner_star GROUP BY ALL
