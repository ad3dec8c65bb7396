-- The listings of US airports that are not closed.
-- needs: airport_rows
SELECT * FROM airport_rows WHERE iso_country = 'US' AND type <> 'closed'
