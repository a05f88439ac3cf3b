SELECT statement_no, l.lot_no, hammer, s.sale_id, copies, max(hammer_ex_vat) AS lot_hammer,
    CASE WHEN count(o.lot_no) = 0 THEN 'no_lot' ELSE 'differs' END AS status
FROM (SELECT *, count(*) AS copies FROM statement_lines WHERE hammer > 0.005 GROUP BY ALL) l
JOIN vendor_statements s USING (statement_no)
LEFT JOIN auction_lots o ON o.sale_id = s.sale_id AND o.lot_no = l.lot_no
GROUP BY statement_no, l.lot_no, hammer, s.sale_id, copies
HAVING bool_or(abs(hammer_ex_vat - hammer) <= 0.005) IS NOT TRUE
