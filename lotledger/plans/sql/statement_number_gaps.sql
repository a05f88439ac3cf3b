SELECT lag(statement_no) OVER (ORDER BY statement_no) + 1 AS first_missing, statement_no - 1 AS last_missing
FROM vendor_statements QUALIFY first_missing <= last_missing
