-- needs: fact_immigration
SELECT (row_number() OVER (ORDER BY cic_id NULLS LAST))::INT AS row_no, *
FROM fact_immigration
QUALIFY row_no <= 20
