SELECT *
FROM arrivals_raw AS lake_names(
    cic_id, year, month, cit, res, port, arrival_date, mode, address, departure_date, age, visa,
    "count", date_logged, dept_visa_issuance, occupation, arrival_flag, departure_flag, update_flag,
    match_flag, birth_year, max_stay_date, gender, "INS_number", airline, admission_number,
    flight_number, visatype
)
