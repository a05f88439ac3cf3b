WITH balances AS (
    SELECT vendor_ref, on_hold,
        total - (SELECT coalesce(sum(amount), 0) FROM payments WHERE statement_no = s.statement_no) AS balance
    FROM vendor_statements s JOIN holds USING (statement_no) WHERE vendor_ref IS NOT NULL
)
SELECT vendor_ref, count(*) FILTER (balance > 0.005) AS open_statements,
    coalesce(sum(balance) FILTER (balance > 0.005 AND NOT on_hold), 0) AS due,
    coalesce(sum(balance) FILTER (balance > 0.005 AND on_hold), 0) AS held,
    coalesce(sum(-balance) FILTER (balance < -0.005), 0) AS "offset",
    round(greatest(due - "offset", 0), 2) AS to_pay, account_name, payee,
    CASE WHEN to_pay = 0 THEN 'nothing_to_pay' WHEN trim(payee, ' ') <> '' THEN 'ready' ELSE 'no_payee' END AS status
FROM balances LEFT JOIN vendors USING (vendor_ref)
GROUP BY vendor_ref, account_name, payee HAVING open_statements > 0
