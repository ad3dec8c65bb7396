-- The table without its ids, whose values are open.
-- needs: label_entries
SELECT code, arg_max(label, line_no) AS country
FROM label_entries
WHERE line_no BETWEEN 10 AND 297
GROUP BY code
