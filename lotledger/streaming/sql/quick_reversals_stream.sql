SELECT DISTINCT p.statement_no, p.amount, p.entered_at AS paid_at, r.entered_at AS reversed_at
FROM transfers p JOIN transfers r ON r.statement_no = p.statement_no AND r.amount = -p.amount
WHERE p.amount > 0 AND r.entered_at BETWEEN p.entered_at AND p.entered_at + INTERVAL 48 HOUR
