SELECT entry_date,
    CASE
        WHEN s.statement_no IS NULL THEN 'no_statement'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN pay_type IS NULL THEN 'no_type'
        WHEN pay_date IS NULL THEN 'no_pay_date'
        ELSE 'accepted'
    END AS status,
    count(*) AS entries, coalesce(sum(amount), 0) AS amount
FROM payments p LEFT JOIN vendor_statements s ON s.statement_no = p.statement_no
GROUP BY 1, 2
