-- needs: latest_records
WITH RECURSIVE counts AS (
    SELECT i94res AS res, i94addr AS state, count(*) AS observed FROM latest_records GROUP BY ALL
), estimates(pass, res, state, observed, no_state, no_res, estimated) AS (
    SELECT 0, c.res, c.state, c.observed, coalesce(r.observed, 0), coalesce(s.observed, 0),
        c.observed::DOUBLE
    FROM counts c
    LEFT JOIN counts r ON r.res = c.res AND r.state IS NULL
    LEFT JOIN counts s ON s.state = c.state AND s.res IS NULL
    WHERE c.res IS NOT NULL AND c.state IS NOT NULL
    UNION ALL
    SELECT pass + 1, res, state, observed, no_state, no_res,
        observed + no_state * estimated / sum(estimated) OVER (PARTITION BY res)
            + no_res * estimated / sum(estimated) OVER (PARTITION BY state)
    FROM estimates
    WHERE pass < 10
)
SELECT res, state, observed, estimated FROM estimates WHERE pass = 10
