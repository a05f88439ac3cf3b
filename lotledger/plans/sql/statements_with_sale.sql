SELECT statement_no, sale_id, sale_no, sale_date FROM statements
