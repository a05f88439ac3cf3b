SELECT statement_no, statement_date FROM statements WHERE statement_date > DATE '2024-01-02'
