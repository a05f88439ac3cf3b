SELECT payee_key, count(DISTINCT vendor_ref) AS accounts, min(vendor_ref) AS first_client_ref,
    count(DISTINCT name_key) AS account_names, coalesce(sum(amount), 0) AS bank_transfer
FROM vendors LEFT JOIN vendor_statements USING (vendor_ref) LEFT JOIN transfers USING (statement_no)
WHERE payee_key IS NOT NULL
GROUP BY payee_key HAVING accounts >= 2
