SELECT vendor_ref, pay_date, page, payee,
    list(struct_pack(statement_no, sale_no, bank_transfer := round(bank_transfer, 2)) ORDER BY statement_no) AS entries,
    sum(round(bank_transfer, 2)) AS page_total
FROM (
    SELECT *, (row_number() OVER (PARTITION BY vendor_ref, pay_date ORDER BY statement_no) + 19) // 20 AS page
    FROM paid WHERE vendor_ref IS NOT NULL AND pay_date IS NOT NULL
)
GROUP BY vendor_ref, pay_date, page, payee
