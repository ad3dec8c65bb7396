-- needs: arrivals_by_month
SELECT * FROM arrivals_by_month ORDER BY month, year LIMIT 5
