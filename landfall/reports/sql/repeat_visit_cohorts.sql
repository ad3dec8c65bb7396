-- needs: latest_records
WITH visits AS (
    SELECT trim(insnum, e' \t\r\n') AS traveller, arrived,
        date_trunc('month', min(arrived) OVER (PARTITION BY traveller))::DATE AS cohort_month
    FROM latest_records
    WHERE arrived IS NOT NULL AND traveller <> ''
), cohorts AS (
    SELECT cohort_month, count(DISTINCT traveller) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, arrived)::INT AS months_later,
    count(DISTINCT traveller) AS travellers, count(*) AS arrivals, cohort_size,
    travellers / cohort_size AS share
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
