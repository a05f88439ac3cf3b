WITH raised AS (
    SELECT statement_date,
        coalesce(goods, 0) + coalesce(goods_vat, 0) AS buyers,
        -coalesce(separated, 0) AS commission,
        -coalesce(vendor_charges, 0) AS charges,
        -coalesce(separated_vat, 0) - coalesce(vendor_charges_vat, 0) AS vat,
        -coalesce(total, 0) AS vendors,
        -(buyers + commission + charges + vat + vendors) AS suspense
    FROM statements
),
journal AS (
    SELECT statement_date AS posting_date,
        unnest(['buyers', 'commission', 'charges', 'vat', 'vendors', 'suspense']) AS account,
        unnest([buyers, commission, charges, vat, vendors, suspense]) AS amount
    FROM raised
    UNION ALL SELECT pay_date, 'vendors', amount FROM payments
    UNION ALL SELECT pay_date, pay_kind, -amount FROM payments
)
SELECT *, sum(debit - credit) OVER (PARTITION BY account ORDER BY posting_month NULLS FIRST) AS balance
FROM (
    SELECT account, CAST(date_trunc('month', posting_date) AS DATE) AS posting_month, count(*) AS postings,
        sum(greatest(amount, 0)) AS debit, sum(greatest(-amount, 0)) AS credit
    FROM journal WHERE amount <> 0 GROUP BY ALL
)
