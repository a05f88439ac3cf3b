WITH stored AS (SELECT * EXCLUDE (reading, run_seq) FROM extracts WHERE reading = 'previous'),
fresh AS (SELECT * EXCLUDE (reading, run_seq) FROM extracts WHERE reading = 'next')
SELECT *, 'unchanged' AS row_state FROM (SELECT * FROM fresh INTERSECT SELECT * FROM stored)
UNION ALL
SELECT f.*, CASE WHEN s.statement_no IS NULL THEN 'inserted' ELSE 'updated' END
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM stored) f
LEFT JOIN stored s ON s.statement_no = f.statement_no AND s.pay_date IS NOT DISTINCT FROM f.pay_date
