SELECT count(*) AS row_count FROM arrivals_raw
