SELECT statement_no, statement_date_text, strftime(statement_date, '%d %b %Y') AS shown FROM statements
