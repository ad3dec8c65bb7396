-- Records per port in four-week windows that start every Monday.
-- needs: dated_records
SELECT i94port AS port, window_start, window_start + 28 AS window_end, count(*) AS records,
    count(*) FILTER (entdepu = 'U') AS corrections,
    count(*) FILTER (logged - arrived > 30) AS late_records
FROM (SELECT *, arrived - unnest(range(28))::INT AS window_start FROM dated_records)
WHERE isodow(window_start) = 1
GROUP BY ALL
