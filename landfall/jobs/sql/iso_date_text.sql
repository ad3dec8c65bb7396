-- needs: dated_records
SELECT cicid AS cic_id, arrived::TEXT AS arrival_text, departed::TEXT AS departure_text,
    logged::TEXT AS logged_text, until_date::TEXT AS until_text
FROM dated_records
