SELECT * EXCLUDE (sale_type),
    row_number() OVER (ORDER BY sale_date NULLS FIRST, sale_no NULLS FIRST, statement_no, pay_date NULLS FIRST)
        AS position
FROM paid
