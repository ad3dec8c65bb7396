-- Open records with the departure notices logged up to 90 days after them.
-- needs: dated_records
SELECT DISTINCT cicid AS cic_id, opening.logged AS opened_on, notice.logged AS noticed_on,
    notice.departed AS departure_date, (notice.logged - opening.logged)::INT AS wait_days
FROM dated_records opening JOIN dated_records notice USING (cicid)
WHERE opening.departed IS NULL AND notice.departed IS NOT NULL AND wait_days BETWEEN 0 AND 90
