-- One country name per numeric code.
-- needs: label_entries
SELECT try_cast(regexp_extract(code, '^\s*(-?\d{1,15}(\.\d+)?)\s*$', 1) AS DOUBLE) AS country_code,
    arg_max(label, line_no) AS country
FROM label_entries
WHERE line_no BETWEEN 10 AND 297
GROUP BY ALL
