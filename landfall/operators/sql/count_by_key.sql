SELECT cicid AS cic_id, count(*) AS row_count FROM arrivals_raw GROUP BY cicid
