WITH judged AS (
    SELECT statement_no, sale_id, total, coalesce(
        statement_date <= DATE '2024-06-30' - 180 AND left_to_pay BETWEEN -0.005 AND 0.005 AND NOT EXISTS (
            FROM payments p
            WHERE p.statement_no = s.statement_no AND greatest(pay_date, entry_date) > DATE '2024-06-30' - 180
        ), false) AS archived
    FROM statements s
),
stored AS (
    SELECT 'vendor_statements' AS table_name, archived, total AS control FROM judged
    UNION ALL
    SELECT 'statement_payments', archived, amount FROM statement_payments LEFT JOIN judged USING (statement_no)
    UNION ALL
    SELECT 'statement_lines', archived, hammer FROM statement_lines LEFT JOIN judged USING (statement_no)
    UNION ALL
    SELECT 'auction_lots', (
        SELECT min(archived) FROM statement_lines l JOIN judged j USING (statement_no)
        WHERE j.sale_id = o.sale_id AND l.lot_no = o.lot_no
    ), hammer_ex_vat
    FROM auction_lots o
),
stores AS (
    SELECT table_name, unnest(['live', 'archive']) AS store
    FROM unnest(['vendor_statements', 'statement_payments', 'statement_lines', 'auction_lots']) AS t (table_name)
)
SELECT s.table_name, store, count(r.table_name) AS row_count, coalesce(sum(control), 0) AS control_total
FROM stores s LEFT JOIN stored r ON r.table_name = s.table_name AND (archived IS TRUE) = (store = 'archive')
GROUP BY ALL
