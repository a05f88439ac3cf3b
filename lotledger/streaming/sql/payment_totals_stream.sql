SELECT * FROM payment_days
