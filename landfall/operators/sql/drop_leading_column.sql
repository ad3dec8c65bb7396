-- needs: extract_records
SELECT * FROM extract_records
