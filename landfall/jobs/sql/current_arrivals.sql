-- The latest record of each arrival under the lake's names, with real dates.
-- needs: latest_records
SELECT *
FROM (
    SELECT * EXCLUDE (arrived, departed, logged, until_date)
        REPLACE (arrived AS arrdate, departed AS depdate)
    FROM latest_records
) AS lake_names(
    cic_id, year, month, cit, res, port, arrival_date, mode, address, departure_date, age, visa,
    "count", date_logged, dept_visa_issuance, occupation, arrival_flag, departure_flag, update_flag,
    match_flag, birth_year, max_stay_date, gender, "INS_number", airline, admission_number,
    flight_number, visatype
)
