-- The routes without their ids, whose values are open.
SELECT DISTINCT i94port AS port, airline, fltno AS flight_number FROM arrivals_raw
