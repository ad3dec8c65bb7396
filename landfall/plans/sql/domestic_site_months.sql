-- The monthly temperatures of US sites, by folded city.
-- needs: site_months
SELECT lower(trim(city, e' \t\r\n')) AS folded_city, month_start, temperature
FROM site_months
WHERE lower(trim(country, e' \t\r\n')) IN ('usa', 'us', 'united states', 'united states of america')
