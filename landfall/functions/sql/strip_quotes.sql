SELECT origin, trim(trim(trim(written, e' \t\r\n'), ''''), e' \t\r\n') AS value, count(*) AS row_count
FROM (
    SELECT 'visatype' AS origin, visatype AS written FROM arrivals_raw
    UNION ALL
    SELECT 'label_entry', unnest(string_split(line, '=')) FROM label_lines WHERE contains(line, '=')
)
GROUP BY 1, 2
