-- The data lines of the extracts, with their unquoted fields and what is wrong with them.
SELECT *,
    CASE
        WHEN trim(line, e' \t\r\n') = '' THEN 'blank'
        WHEN len(fields) < 29 THEN 'too_few_fields'
        WHEN len(fields) > 29 THEN 'too_many_fields'
        WHEN bad_position IS NOT NULL THEN 'bad_number'
    END AS reason
FROM (
    SELECT *,
        list_filter(
            [2, 3, 4, 5, 6, 8, 9, 11, 12, 13, 14, 22, 27],
            lambda i: NOT regexp_full_match(fields[i], '(\s*-?\d{1,15}(\.\d+)?\s*)?')
        )[1] AS bad_position
    FROM (
        SELECT *,
            list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
                lambda field: if(
                    starts_with(field, '"'),
                    replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
                    field
                )
            ) AS fields
        FROM extract_lines
        WHERE line_no <> 0
    )
)
