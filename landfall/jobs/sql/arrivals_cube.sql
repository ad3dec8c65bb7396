-- needs: named_arrivals
SELECT grouping(month_start, country, i94mode, visatype)::INT AS rolled_up, month_start, country,
    i94mode AS mode, visatype, count(*) AS arrivals
FROM named_arrivals
GROUP BY CUBE (month_start, country, i94mode, visatype)
HAVING count(*) > 0
