SELECT fltno AS flight_number, airline, i94port AS port, cicid AS cic_id FROM arrivals_raw
