-- needs: dated_records
SELECT cicid, arrdate, depdate, arrived AS arrival_date, departed AS departure_date
FROM dated_records
