-- Spark SQL: statements paid by bank transfer and dated after :cutoff, totalled per sale type.
SELECT
    datediff(:as_of, :cutoff) AS lookback_days,
    :cutoff AS cutoff,
    a.sale_type,
    sum(t.paid_rows) AS paid_rows,
    count(*) AS statements,
    CAST(sum(t.bank_transfer) AS DECIMAL(29, 4)) AS bank_transfer
FROM {vendor_statements} s
JOIN {auctions} a ON a.sale_id = s.sale_id
JOIN (
    SELECT statement_no, count(*) AS paid_rows, sum(bank_transfer) AS bank_transfer
    FROM {daily_transfers}
    GROUP BY statement_no
) t ON t.statement_no = s.statement_no
WHERE s.total > 0
    AND s.statement_date > :cutoff
    AND (a.is_standing OR a.sale_date <= :as_of)
GROUP BY a.sale_type
