WITH children AS (
    SELECT 'statement_auction' AS link, CAST(sale_id AS VARCHAR) AS child_key,
        sale_id IN (SELECT sale_id FROM auctions) AS has_parent
    FROM vendor_statements
    UNION ALL SELECT 'statement_vendor', vendor_ref, vendor_ref IN (SELECT client_ref FROM client_accounts)
    FROM vendor_statements
    UNION ALL SELECT 'payment_statement', statement_no, statement_no IN (SELECT statement_no FROM vendor_statements)
    FROM statement_payments
    UNION ALL SELECT 'line_statement', statement_no, statement_no IN (SELECT statement_no FROM vendor_statements)
    FROM statement_lines
    UNION ALL SELECT 'lot_auction', sale_id, sale_id IN (SELECT sale_id FROM auctions) FROM auction_lots
    UNION ALL SELECT 'lot_vat_rate', vat_id, vat_id IN (SELECT vat_id FROM vat_rates) FROM auction_lots
    UNION ALL SELECT 'line_lot', sale_id || '/' || lot_no,
        sale_id || '/' || lot_no IN (SELECT sale_id || '/' || lot_no FROM auction_lots)
    FROM statement_lines JOIN vendor_statements USING (statement_no) WHERE hammer > 0.005
)
SELECT link, count(c.link) AS child_rows, count(c.link) - count(child_key) AS null_keys,
    count(child_key) FILTER (NOT has_parent) AS orphan_rows,
    count(DISTINCT child_key) FILTER (NOT has_parent) AS orphan_keys
FROM (
    SELECT unnest([
        'statement_auction', 'statement_vendor', 'payment_statement', 'line_statement', 'lot_auction', 'lot_vat_rate',
        'line_lot'
    ]) AS link
)
LEFT JOIN children c USING (link)
GROUP BY link
