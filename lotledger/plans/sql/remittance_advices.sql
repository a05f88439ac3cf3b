SELECT vendor_ref, pay_date, payee,
    list(struct_pack(statement_no, sale_no, bank_transfer := round(bank_transfer, 2)) ORDER BY statement_no) AS entries,
    sum(round(bank_transfer, 2)) AS advice_total
FROM paid WHERE vendor_ref IS NOT NULL AND pay_date IS NOT NULL GROUP BY vendor_ref, pay_date, payee
