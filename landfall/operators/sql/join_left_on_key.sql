-- needs: fact_immigration, dim_flight_details
SELECT * FROM fact_immigration LEFT JOIN dim_flight_details USING (cic_id)
