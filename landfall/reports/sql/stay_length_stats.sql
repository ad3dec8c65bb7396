-- needs: latest_records
SELECT visatype, i94mode AS mode, count(*) AS arrivals, count(days) AS completed,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(50 * count(days) + 99) // 100] AS median_days,
    list(days ORDER BY days)[(90 * count(days) + 99) // 100] AS p90_days,
    max(days) AS max_days
FROM (SELECT *, if(departed >= arrived, departed - arrived, NULL)::INT AS days FROM latest_records)
GROUP BY visatype, i94mode
