WITH gone AS (SELECT * REPLACE (run_seq + 1 AS run_seq) FROM run_cells EXCEPT SELECT * FROM run_cells)
SELECT run_id, run_date,
    (SELECT count(*) FROM run_cells WHERE run_seq = r.run_seq) AS snapshot_rows,
    count(n.run_seq) AS new_rows,
    (SELECT count(*) FROM gone WHERE run_seq = r.run_seq) AS gone_rows,
    coalesce(sum(CAST(replace(bank_transfer, ',', '') AS DECIMAL(29, 2))), 0) AS new_transfer,
    count(DISTINCT substring(sale_no, 1, 2)) AS sale_types
FROM runs r LEFT JOIN run_new_cells n ON n.run_seq = r.run_seq
GROUP BY run_id, run_date, r.run_seq
