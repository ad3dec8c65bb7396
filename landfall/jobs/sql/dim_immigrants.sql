-- The table without its ids, whose values are open.
SELECT DISTINCT cicid AS cic_id, i94cit AS cit, i94res AS res, i94visa AS visa, i94bir AS age,
    occup AS occupation, gender, i94addr AS address, insnum AS "INS_number"
FROM arrivals_raw
