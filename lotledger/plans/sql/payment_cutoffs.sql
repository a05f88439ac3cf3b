SELECT *, CAST(entered_at AS DATE) - 180 AS cutoff FROM statement_payments
