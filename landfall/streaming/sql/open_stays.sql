-- The arrivals whose latest record has no departure.
-- needs: latest_records
SELECT cicid AS cic_id, arrived AS arrival_date, i94port AS port, visatype, until_date,
    dtadfile AS date_logged
FROM latest_records
WHERE arrived IS NOT NULL AND departed IS NULL
