-- Every airport listing, with longitude and latitude where both are usable.
-- needs: airport_rows
SELECT * EXCLUDE (pieces, x, y, usable), if(usable, x, NULL) AS lon, if(usable, y, NULL) AS lat
FROM (
    SELECT *,
        string_split(coordinates, ',') AS pieces,
        try_cast(regexp_extract(pieces[1], '^\s*(-?\d{1,15}(\.\d+)?)\s*$', 1) AS DOUBLE) AS x,
        try_cast(regexp_extract(pieces[2], '^\s*(-?\d{1,15}(\.\d+)?)\s*$', 1) AS DOUBLE) AS y,
        len(pieces) = 2 AND abs(x) <= 180 AND abs(y) <= 90 AS usable
    FROM airport_rows
)
