-- needs: named_arrivals, country_names
WITH flows AS (
    SELECT birth.country AS birth_country, a.country AS residence, count(*) AS arrivals,
        count(*) / sum(count(*)) OVER (PARTITION BY a.country) AS share
    FROM named_arrivals a JOIN country_names birth ON birth.country_code = i94cit
    WHERE a.country IS NOT NULL
    GROUP BY birth.country, a.country
)
SELECT f.birth_country, f.residence, f.arrivals, coalesce(back.arrivals, 0) AS reverse_arrivals,
    f.share AS share_of_residence
FROM flows f
LEFT JOIN flows back ON back.birth_country = f.residence AND back.residence = f.birth_country
WHERE f.birth_country <> f.residence
