SELECT column_name, code, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM arrivals_raw) AS share
FROM arrivals_raw UNPIVOT INCLUDE NULLS (
    code FOR column_name IN (
        i94port, i94addr, visa_office, entdepa, entdepd, entdepu, matflag, gender, airline, visatype
    )
)
GROUP BY column_name, code
