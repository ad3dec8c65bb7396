-- needs: fact_immigration
WITH daily AS (
    SELECT arrival_date, count(*) AS n
    FROM fact_immigration
    WHERE cic_id IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE
        AS arrival_date
    FROM daily
)
SELECT arrival_date, weekofyear(arrival_date)::INT AS iso_week,
    isodow(arrival_date)::INT AS weekday, coalesce(n, 0) AS arrivals,
    avg(coalesce(n, 0)) OVER (ORDER BY arrival_date ROWS 6 PRECEDING) AS avg_7_days,
    (sum(coalesce(n, 0)) OVER (PARTITION BY year(arrival_date) ORDER BY arrival_date))::BIGINT
        AS year_to_date
FROM calendar LEFT JOIN daily USING (arrival_date)
