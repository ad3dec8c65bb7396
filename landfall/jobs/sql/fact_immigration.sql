-- needs: dated_records
SELECT cicid AS cic_id, i94yr AS year, i94mon AS month, arrived AS arrival_date,
    departed AS departure_date, i94mode AS mode, visatype
FROM dated_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY cicid ORDER BY i94yr, i94mon, arrdate, depdate, i94mode, visatype
)
