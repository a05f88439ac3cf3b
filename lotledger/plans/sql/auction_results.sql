WITH offered AS (
    SELECT sale_id, count(lot_no) AS lots, count(*) FILTER (hammer_ex_vat > 0.005) AS sold_lots,
        coalesce(sum(hammer_ex_vat) FILTER (hammer_ex_vat > 0.005), 0) AS hammer,
        coalesce(sum(commission_ex_vat) FILTER (hammer_ex_vat > 0.005), 0) AS commission
    FROM auctions LEFT JOIN auction_lots USING (sale_id) GROUP BY sale_id
),
raised AS (
    SELECT sale_id, count(statement_no) AS statements, count(DISTINCT vendor_ref) AS vendor_count,
        coalesce(sum(total), 0) AS total, coalesce(sum(left_to_pay), 0) AS left_to_pay
    FROM auctions LEFT JOIN vendor_statements USING (sale_id) GROUP BY sale_id
),
sent AS (
    SELECT sale_id, coalesce(sum(amount), 0) AS bank_transfer
    FROM auctions LEFT JOIN vendor_statements USING (sale_id) LEFT JOIN transfers USING (statement_no) GROUP BY sale_id
)
SELECT * FROM auctions JOIN offered USING (sale_id) JOIN raised USING (sale_id) JOIN sent USING (sale_id)
