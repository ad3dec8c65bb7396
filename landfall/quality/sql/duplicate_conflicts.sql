WITH repeated AS (
    SELECT cicid, count(*) AS row_count, count(DISTINCT arrivals_raw) AS versions
    FROM arrivals_raw
    WHERE cicid IS NOT NULL
    GROUP BY cicid
    HAVING count(*) > 1
), disagreements AS (
    SELECT cicid, list(name) AS names
    FROM (
        SELECT cicid, count(DISTINCT [COLUMNS(* EXCLUDE cicid)]) FROM arrivals_raw GROUP BY cicid
    ) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE cicid)))
    WHERE n > 1
    GROUP BY cicid
)
SELECT cicid AS cic_id, row_count, versions,
    coalesce(array_to_string(list_filter(
        [
            'i94yr', 'i94mon', 'i94cit', 'i94res', 'i94port', 'arrdate', 'i94mode', 'i94addr',
            'depdate', 'i94bir', 'i94visa', 'count', 'dtadfile', 'visa_office', 'occup', 'entdepa',
            'entdepd', 'entdepu', 'matflag', 'biryear', 'dtaddto', 'gender', 'insnum', 'airline',
            'admnnum', 'fltno', 'visatype'
        ],
        lambda name: list_contains(names, name)
    ), ','), '') AS differing_columns
FROM repeated LEFT JOIN disagreements USING (cicid)
