SELECT sale_type, CAST(row_number() OVER (PARTITION BY sale_type ORDER BY received DESC, vendor_ref) AS INT) AS place,
    vendor_ref, account_name, statements, received AS bank_transfer
FROM (
    SELECT sale_type, vendor_ref, account_name, count(DISTINCT statement_no) AS statements,
        sum(bank_transfer) AS received
    FROM paid WHERE vendor_ref IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
