-- needs: named_arrivals
SELECT country, visa, age_band, count(*) FILTER (sex = 'F') AS female,
    count(*) FILTER (sex = 'M') AS male, count(*) - female - male AS other, count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (
    SELECT country, i94visa AS visa, upper(trim(gender, e' \t\r\n')) AS sex,
        if(i94bir BETWEEN 0 AND 120, least(floor(i94bir / 10) * 10, 80), NULL)::INT AS age_band
    FROM named_arrivals
)
GROUP BY country, visa, age_band
