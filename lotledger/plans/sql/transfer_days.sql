SELECT statement_no, pay_date, bank_transfer FROM payment_days WHERE bank_transfer <> 0
