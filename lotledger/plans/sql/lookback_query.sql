SELECT lookback_days, DATE '2024-06-30' - lookback_days AS cutoff, sale_type, count(*) AS paid_rows,
    count(DISTINCT statement_no) AS statements, sum(bank_transfer) AS bank_transfer
FROM statements
JOIN payment_days USING (statement_no)
JOIN (SELECT unnest([30, 180, 365]) AS lookback_days) ON statement_date > DATE '2024-06-30' - lookback_days
WHERE total > 0 AND (sale_date <= DATE '2024-06-30' OR is_standing) AND bank_transfer <> 0
GROUP BY lookback_days, sale_type
