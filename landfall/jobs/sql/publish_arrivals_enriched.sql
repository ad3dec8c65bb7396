-- needs: named_arrivals, country_names, dim_cities, open_airports, city_figures
-- needs: domestic_site_months
WITH ports AS (
    SELECT *, lower(trim(city, e' \t\r\n')) AS folded_city FROM dim_cities
), gateways AS (
    SELECT iata_code, min(ident) AS ident FROM open_airports GROUP BY ALL
), weather AS (
    SELECT folded_city, month_start, avg(temperature) AS mean FROM domestic_site_months GROUP BY ALL
)
SELECT cicid AS cic_id, arrived AS arrival_date, i94port AS port, a.country AS residence,
    birth.country AS birth_country, p.city AS port_city, p.state AS port_state,
    ident AS airport_ident, population AS city_population, mean AS month_temp
FROM named_arrivals a
LEFT JOIN country_names birth ON birth.country_code = i94cit
LEFT JOIN ports p ON p.code = i94port
LEFT JOIN gateways ON iata_code = i94port
LEFT JOIN city_figures c ON c.city = p.folded_city AND c.state_code = p.state
LEFT JOIN weather w ON w.folded_city = p.folded_city AND w.month_start = a.month_start
