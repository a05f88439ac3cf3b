SELECT statement_no, total, pay_date, cheque_total, contra_total, bank_transfer
FROM vendor_statements LEFT JOIN payment_days USING (statement_no)
