SELECT * FROM arrivals_raw
