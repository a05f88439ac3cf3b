WITH payable AS (
    SELECT statement_no, sale_type, statement_date, total,
        CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS balance_date
    FROM statements WHERE total > 0 AND statement_date IS NOT NULL
),
balances AS (
    SELECT sale_type, balance_date, total - coalesce(sum(amount) FILTER (pay_date <= balance_date), 0) AS balance,
        statement_date <= balance_date AND balance > 0.005 AS is_open
    FROM payable LEFT JOIN statement_payments USING (statement_no)
    GROUP BY statement_no, sale_type, statement_date, total, balance_date
)
SELECT sale_type, balance_date, count(*) FILTER (is_open) AS open_statements,
    coalesce(sum(balance) FILTER (is_open), 0) AS outstanding
FROM balances GROUP BY sale_type, balance_date
