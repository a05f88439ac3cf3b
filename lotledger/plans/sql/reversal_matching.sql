SELECT r.statement_no, r.pay_date, r.pay_type, r.amount, r.entered_at, copies,
    o.entered_at AS original_entered_at, o.pay_date AS original_pay_date,
    CASE
        WHEN o.entered_at IS NULL THEN 'unmatched'
        WHEN o.pay_date IS NOT DISTINCT FROM r.pay_date THEN 'same_date'
        ELSE 'other_date'
    END AS status
FROM (SELECT *, count(*) AS copies FROM payments WHERE amount < 0 AND statement_no IS NOT NULL GROUP BY ALL) r
LEFT JOIN payments o
    ON o.statement_no = r.statement_no AND o.pay_kind = r.pay_kind AND o.amount = -r.amount
    AND o.entered_at <= r.entered_at
QUALIFY row_number() OVER (
    PARTITION BY r.statement_no, r.pay_date, r.pay_type, r.amount, r.entered_at
    ORDER BY o.entered_at DESC, o.pay_date DESC NULLS LAST
) = 1
