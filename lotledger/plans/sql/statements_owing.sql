SELECT statement_no, total FROM vendor_statements WHERE total > 0
