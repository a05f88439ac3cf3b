WITH months AS (
    SELECT coalesce(sale_type, '') AS sale_type, CAST(date_trunc('month', pay_date) AS DATE) AS pay_month,
        count(*) AS entries,
        coalesce(sum(amount) FILTER (pay_kind = 'transfer'), 0) AS bank_transfer,
        coalesce(sum(amount) FILTER (pay_kind = 'cheque'), 0) AS cheque_total,
        coalesce(sum(amount) FILTER (pay_kind = 'contra'), 0) AS contra_total,
        coalesce(sum(amount) FILTER (pay_kind = 'untyped'), 0) AS untyped_total,
        count(*) FILTER (pay_kind = 'transfer') / count(*) AS transfer_share
    FROM payments LEFT JOIN statements USING (statement_no)
    WHERE pay_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, m.bank_transfer - earlier.bank_transfer AS transfer_change
FROM months m
LEFT JOIN months earlier ON earlier.sale_type = m.sale_type AND earlier.pay_month + INTERVAL 1 MONTH = m.pay_month
