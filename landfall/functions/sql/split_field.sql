-- needs: airport_rows
SELECT ident,
    trim(string_split(coordinates, ',')[1], e' \t\r\n') AS longitude_text,
    trim(string_split(coordinates, ',')[2], e' \t\r\n') AS latitude_text
FROM airport_rows
