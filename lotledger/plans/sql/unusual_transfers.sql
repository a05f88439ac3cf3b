WITH usual AS (
    SELECT vendor_ref, statement_no, pay_date, entered_at, amount,
        quantile_disc(amount, 0.5) OVER (PARTITION BY vendor_ref) AS usual_amount
    FROM transfers JOIN vendor_statements USING (statement_no)
    WHERE amount > 0 AND vendor_ref IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY vendor_ref) >= 10
)
SELECT *, quantile_disc(abs(amount - usual_amount), 0.5) OVER (PARTITION BY vendor_ref) AS spread
FROM usual QUALIFY amount > usual_amount + 20 * spread
