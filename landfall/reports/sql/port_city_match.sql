-- needs: latest_records, dim_cities, city_figures
SELECT code AS port, p.city AS port_city, p.state AS port_state, matched_city, edits, population,
    (SELECT count(*) FROM latest_records WHERE i94port = code) AS arrivals
FROM dim_cities p
LEFT JOIN (
    -- DuckDB counts edits in bytes, so each pair of names is first recoded to one byte per letter.
    SELECT code, matched_city, population,
        levenshtein(translate(label, letters, bytes), translate(matched_city, letters, bytes))::INT
            AS edits
    FROM (
        SELECT code, lower(trim(p.city, e' \t\r\n')) AS label, c.city AS matched_city, population,
            array_to_string(list_sort(list_distinct(string_split(label || c.city, ''))), '')
                AS letters,
            array_to_string(list_transform(range(1, 128), lambda i: chr(i::INT)), '') AS bytes
        FROM dim_cities p JOIN city_figures c ON c.state_code = p.state
    )
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY edits, matched_city) = 1
) USING (code)
