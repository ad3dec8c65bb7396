-- The table without its ids, whose values are open.
SELECT DISTINCT cicid AS cic_id, fltno AS flight_number, airline FROM arrivals_raw
