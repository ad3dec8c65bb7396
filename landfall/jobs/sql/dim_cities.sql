-- The table without its ids, whose values are open.
-- needs: label_entries
SELECT code,
    trim(string_split(arg_max(label, line_no), ',')[1], e' \t\r\n') AS city,
    trim(string_split(arg_max(label, line_no), ',')[2], e' \t\r\n') AS state
FROM label_entries
WHERE line_no BETWEEN 303 AND 961
GROUP BY code
