-- needs: dated_records
WITH days AS (
    SELECT *, (i94res, i94addr, i94mode, airline, arrived, departed) AS tracked
    FROM dated_records
    WHERE cicid IS NOT NULL AND logged IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cicid, logged
        ORDER BY i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate,
            i94bir, i94visa, "count", visa_office, occup, entdepa, entdepd, entdepu, matflag,
            biryear, dtaddto, gender, insnum, airline, admnnum, fltno, visatype
    )
), changes AS (
    SELECT *
    FROM days
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cicid ORDER BY logged)
)
SELECT cicid AS cic_id, (row_number() OVER history)::INT AS version_no, i94res AS res,
    i94addr AS address, i94mode AS mode, airline, arrived AS arrival_date,
    departed AS departure_date, logged AS valid_from, lead(logged) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY cicid ORDER BY logged)
