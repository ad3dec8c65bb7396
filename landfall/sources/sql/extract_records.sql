-- The good lines of the extracts as typed records.
-- needs: extract_fields
SELECT f[2]::DOUBLE AS cicid, f[3]::DOUBLE AS i94yr, f[4]::DOUBLE AS i94mon, f[5]::DOUBLE AS i94cit,
    f[6]::DOUBLE AS i94res, f[7] AS i94port, f[8]::DOUBLE AS arrdate, f[9]::DOUBLE AS i94mode,
    f[10] AS i94addr, f[11]::DOUBLE AS depdate, f[12]::DOUBLE AS i94bir, f[13]::DOUBLE AS i94visa,
    f[14]::DOUBLE AS "count", f[15] AS dtadfile, f[16] AS visa_office, f[17] AS occup,
    f[18] AS entdepa, f[19] AS entdepd, f[20] AS entdepu, f[21] AS matflag,
    f[22]::DOUBLE AS biryear, f[23] AS dtaddto, f[24] AS gender, f[25] AS insnum, f[26] AS airline,
    f[27]::DOUBLE AS admnnum, f[28] AS fltno, f[29] AS visatype, file_name, line_no
FROM (
    SELECT *, list_transform(fields, lambda field: nullif(field, '')) AS f
    FROM extract_fields
    WHERE reason IS NULL
)
