SELECT vendor_ref, entry_date, sum(debit) AS raised, sum(credit) AS paid,
    sum(sum(debit - credit)) OVER (PARTITION BY vendor_ref ORDER BY entry_date) AS balance
FROM (
    SELECT vendor_ref, statement_date AS entry_date, total AS debit, 0 AS credit FROM statements
    UNION ALL SELECT vendor_ref, pay_date, 0, amount FROM statement_payments JOIN vendor_statements USING (statement_no)
)
WHERE vendor_ref IS NOT NULL AND entry_date IS NOT NULL AND debit IS NOT NULL AND credit IS NOT NULL
GROUP BY vendor_ref, entry_date
