SELECT CASE grouping(sale_type, sale_no) WHEN 0 THEN 'sale' WHEN 1 THEN 'type' ELSE 'all' END AS total_level,
    sale_type, sale_no, count(DISTINCT statement_no) AS statements, count(*) AS paid_rows,
    coalesce(sum(amount) FILTER (is_first), 0) AS amount,
    coalesce(sum(left_to_pay) FILTER (is_first), 0) AS left_to_pay,
    coalesce(sum(net_total) FILTER (is_first), 0) AS net_total,
    coalesce(sum(bank_transfer), 0) AS bank_transfer
FROM (
    SELECT * REPLACE (coalesce(sale_no, '') AS sale_no), row_number() OVER (PARTITION BY statement_no) = 1 AS is_first
    FROM paid
)
GROUP BY ROLLUP (sale_type, sale_no)
