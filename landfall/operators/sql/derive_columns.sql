-- needs: dated_records
SELECT cicid AS cic_id, i94yr AS year, i94mon AS month, arrived AS arrival_date,
    departed AS departure_date, i94mode AS mode, visatype,
    if(departed >= arrived, departed - arrived, NULL)::INT AS days
FROM dated_records
