-- needs: label_entries
WITH headings AS (
    SELECT line_no AS heading_no,
        lower(regexp_extract(trim(line, e' \t\r\n'), '^(?i:value)[ \t]+\$?(\w+)$', 1)) AS list_name
    FROM label_lines
    WHERE list_name <> ''
)
SELECT list_name, code, arg_max(label, line_no) AS label, max(line_no) AS line_no
FROM label_entries ASOF JOIN headings ON line_no > heading_no
WHERE NOT starts_with(trim(line, e' \t\r\n'), '/*')
GROUP BY list_name, code
