SELECT l.*, hammer > 0.005 AS sold, sale_id, vendor_ref
FROM statement_lines l LEFT JOIN vendor_statements USING (statement_no)
