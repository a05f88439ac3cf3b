-- The daily job's outbox without report_path, which differs from run to run.
SELECT route_key, recipients, recipients IS NOT NULL AS routed, title || ' Payments Raised Yesterday' AS subject,
    'Yesterday''s paid statements' AS body, 'paidStatements.csv' AS attachment_name, detail_rows, bank_transfer
FROM (
    SELECT sale_type AS route_key, sale_type AS title, count(*) AS detail_rows, sum(bank_transfer) AS bank_transfer
    FROM new_rows GROUP BY sale_type
    UNION ALL
    SELECT 'master', 'All', count(*), coalesce(sum(bank_transfer), 0) FROM new_rows
)
LEFT JOIN routes USING (route_key)
