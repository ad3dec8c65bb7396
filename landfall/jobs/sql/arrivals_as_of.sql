-- needs: arrival_versions
SELECT *
FROM arrival_versions
WHERE valid_from <= DATE '2016-06-30'
QUALIFY version_no = max(version_no) OVER (PARTITION BY cic_id)
