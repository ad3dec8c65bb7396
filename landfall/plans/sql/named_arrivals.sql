-- The latest records with their month of arrival and the name of their residence.
-- needs: latest_records, country_names
SELECT latest_records.*, country, date_trunc('month', arrived)::DATE AS month_start
FROM latest_records LEFT JOIN country_names ON country_code = i94res
