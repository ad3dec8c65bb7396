-- Every line of the label file that has an equals sign, as code and label.
SELECT line_no, line,
    trim(trim(trim(before, e' \t\r\n'), ''''), e' \t\r\n') AS code,
    trim(trim(trim(regexp_replace(after, ';$', ''), e' \t\r\n'), ''''), e' \t\r\n') AS label
FROM (
    SELECT *,
        substr(line, 1, strpos(line, '=') - 1) AS before,
        trim(substr(line, strpos(line, '=') + 1), e' \t\r\n') AS after
    FROM label_lines
    WHERE contains(line, '=')
)
