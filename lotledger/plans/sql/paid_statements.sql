SELECT * EXCLUDE (sale_type) FROM paid
