WITH all_rows AS (
    SELECT 'auctions' AS table_name, [*COLUMNS(*)] AS vals, NULL AS control
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM auctions)
    UNION ALL SELECT 'client_accounts', [*COLUMNS(*)], NULL
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM client_accounts)
    UNION ALL SELECT 'vendor_statements', [*COLUMNS(*)], total
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vendor_statements)
    UNION ALL SELECT 'statement_payments', [*COLUMNS(*)], amount
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM statement_payments)
    UNION ALL SELECT 'statement_lines', [*COLUMNS(*)], hammer
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM statement_lines)
    UNION ALL SELECT 'auction_lots', [*COLUMNS(*)], hammer_ex_vat
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM auction_lots)
    UNION ALL SELECT 'vat_rates', [*COLUMNS(*)], NULL
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vat_rates)
    UNION ALL SELECT unnest([
        'auctions', 'client_accounts', 'vendor_statements', 'statement_payments', 'statement_lines', 'auction_lots',
        'vat_rates'
    ]), NULL, NULL
)
SELECT table_name, count(vals) AS row_count, count(vals) - count(DISTINCT vals) AS repeated_rows,
    CAST(coalesce(sum(len(vals) - list_count(vals)), 0) AS BIGINT) AS null_cells,
    sum(CAST(control AS DECIMAL(19, 4))) AS control_total
FROM all_rows GROUP BY table_name
