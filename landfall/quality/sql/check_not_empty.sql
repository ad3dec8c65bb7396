-- needs: lake_table_counts
SELECT table_name, row_count, row_count > 0 AS passed FROM lake_table_counts
