SELECT statement_no, pay_date, cheque_total, contra_total, bank_transfer FROM payment_days
