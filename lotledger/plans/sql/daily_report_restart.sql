WITH first_run AS (SELECT * FROM cells WHERE reading = 'previous'),
second_run AS (SELECT * FROM cells WHERE reading = 'current')
SELECT 1 AS attempt, true AS committed, DATE '2024-05-31' AS baseline_date, count(*) AS baseline_rows,
    count(*) AS detail_rows, count(DISTINCT substring(sale_no, 1, 2)) + 1 AS messages
FROM first_run
UNION ALL SELECT 2, false, DATE '2024-05-31', count(*), NULL, NULL FROM first_run
UNION ALL SELECT 3, true, DATE '2024-06-30', (SELECT count(*) FROM second_run), count(*), count(DISTINCT sale_type) + 1
FROM new_rows
UNION ALL SELECT 4, true, DATE '2024-06-30', count(*), 0, 1 FROM second_run
