SELECT statement_no, s.sale_id, l.lot_no, hammer, lot_rows IS NOT NULL AS matched, lot_rows
FROM statement_lines l
LEFT JOIN vendor_statements s USING (statement_no)
LEFT JOIN (SELECT sale_id, lot_no, count(*) AS lot_rows FROM auction_lots GROUP BY ALL) o
    ON o.sale_id = s.sale_id AND o.lot_no = CASE WHEN hammer > 0.005 THEN l.lot_no END
