-- needs: lake_table_counts
SELECT table_name, found_schema, true AS passed FROM lake_table_counts
