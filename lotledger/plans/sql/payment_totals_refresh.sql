WITH stored AS (
    SELECT statement_no, pay_date, true AS was_stored,
        sum(CASE WHEN pay_kind = 'transfer' THEN amount ELSE 0 END) AS previous_transfer
    FROM payments WHERE entered_at < TIMESTAMP '2024-06-01' GROUP BY statement_no, pay_date
)
SELECT p.statement_no, p.pay_date, cheque_total, contra_total, bank_transfer,
    coalesce(was_stored, false) AS was_stored, previous_transfer
FROM payment_days p
LEFT JOIN stored s ON s.statement_no IS NOT DISTINCT FROM p.statement_no AND s.pay_date IS NOT DISTINCT FROM p.pay_date
WHERE last_entered >= TIMESTAMP '2024-06-01'
