-- The airports as their CSV file gives them.
SELECT nullif(COLUMNS(*), '') FROM airports_raw
