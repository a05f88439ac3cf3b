SELECT statement_no, vendor_ref, statement_date, pay_date, amount, entered_at,
    CAST(entry_date - statement_date AS INT) AS days_after
FROM transfers JOIN statements USING (statement_no)
WHERE amount <> 0 AND total > 0 AND days_after >= 180
