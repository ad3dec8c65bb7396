-- needs: named_arrivals
SELECT country, visatype, count(*) AS due,
    count(*) FILTER (departed > until_date AND departed <= DATE '2016-12-31') AS left_late,
    count(*) FILTER (departed IS NULL OR departed > DATE '2016-12-31') AS not_departed,
    (left_late + not_departed) / due AS overstay_rate
FROM named_arrivals
WHERE until_date < DATE '2016-12-31'
GROUP BY country, visatype
