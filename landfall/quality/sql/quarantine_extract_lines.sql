-- needs: extract_fields
SELECT file_name, line_no, line, reason, if(reason = 'bad_number', name, NULL) AS bad_column
FROM extract_fields
LEFT JOIN (
    VALUES (2, 'cicid'), (3, 'i94yr'), (4, 'i94mon'), (5, 'i94cit'), (6, 'i94res'), (8, 'arrdate'),
        (9, 'i94mode'), (11, 'depdate'), (12, 'i94bir'), (13, 'i94visa'), (14, 'count'),
        (22, 'biryear'), (27, 'admnnum')
) numeric_columns(bad_position, name) USING (bad_position)
WHERE reason IS NOT NULL
