SELECT statement_no, total, min(entered_at) AS alert_at, arg_min(so_far, entered_at) AS paid_at_alert, paid_final
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY statement_no ORDER BY entered_at) AS so_far,
        sum(amount) OVER (PARTITION BY statement_no) AS paid_final
    FROM statement_payments JOIN vendor_statements USING (statement_no) WHERE amount IS NOT NULL AND total > 0
)
WHERE so_far > total + 0.005 GROUP BY statement_no, total, paid_final
