SELECT statement_no, sale_id, sale_no, sale_date FROM statements WHERE sale_date <= DATE '2024-06-30' OR is_standing
