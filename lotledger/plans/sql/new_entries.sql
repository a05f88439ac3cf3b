SELECT * EXCLUDE (sale_type) FROM new_rows
