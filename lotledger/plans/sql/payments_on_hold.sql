SELECT statement_no, vendor_ref, total, notes, sum(amount) AS paid_out, min(entered_at) FILTER (amount > 0) AS since
FROM vendor_statements JOIN holds USING (statement_no) JOIN payments USING (statement_no)
WHERE on_hold AND pay_kind IN ('transfer', 'cheque')
GROUP BY ALL HAVING paid_out > 0.005
