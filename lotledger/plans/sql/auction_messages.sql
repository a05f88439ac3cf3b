SELECT sale_id, substring(coalesce(sale_no, ''), 1, 2) || ' Payments Raised Yesterday' AS subject,
    'Yesterday''s paid statements' AS body, 'paidStatements.csv' AS attachment_name
FROM auctions
