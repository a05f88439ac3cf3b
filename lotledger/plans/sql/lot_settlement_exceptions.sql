SELECT sale_id, lot_no, hammer_ex_vat, count(statement_no) AS line_count,
    list_sort(list_distinct(list(statement_no))) AS statement_nos,
    CASE WHEN line_count = 0 THEN 'unsettled' ELSE 'settled_repeatedly' END AS status
FROM (SELECT sale_id, lot_no, max(hammer_ex_vat) AS hammer_ex_vat FROM auction_lots GROUP BY ALL)
LEFT JOIN (SELECT * FROM statement_lines JOIN vendor_statements USING (statement_no) WHERE hammer > 0.005)
    USING (sale_id, lot_no)
WHERE hammer_ex_vat > 0.005
GROUP BY sale_id, lot_no, hammer_ex_vat
HAVING line_count <> 1
