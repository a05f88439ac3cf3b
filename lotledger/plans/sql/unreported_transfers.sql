SELECT p.statement_no, pay_date, bank_transfer,
    CASE
        WHEN s.statement_no IS NULL THEN 'no_statement'
        WHEN total IS NULL OR total <= 0 THEN 'total_not_positive'
        WHEN NOT has_auction THEN 'no_auction'
        WHEN (sale_date <= DATE '2024-06-30' OR is_standing) IS NOT TRUE THEN 'sale_not_held'
        WHEN statement_date IS NULL THEN 'no_statement_date'
        WHEN statement_date <= DATE '2024-01-02' THEN 'outside_lookback'
    END AS reason
FROM payment_days p LEFT JOIN statements s ON s.statement_no = p.statement_no
WHERE bank_transfer <> 0 AND reason IS NOT NULL
