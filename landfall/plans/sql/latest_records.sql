-- The last logged record of each non-null arrival id.
-- needs: dated_records
SELECT *
FROM dated_records
WHERE cicid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cicid
    ORDER BY dtadfile DESC NULLS LAST, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode,
        i94addr, depdate, i94bir, i94visa, "count", visa_office, occup, entdepa, entdepd, entdepu,
        matflag, biryear, dtaddto, gender, insnum, airline, admnnum, fltno, visatype
)
