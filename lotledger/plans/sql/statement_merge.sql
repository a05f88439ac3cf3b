SELECT * FROM merged_statements
