WITH sides AS (
    SELECT statement_no, pay_date, name, max(cell) FILTER (reading = 'previous') AS was,
        max(cell) FILTER (reading = 'next') AS now
    FROM (SELECT * EXCLUDE (run_seq) FROM cells WHERE reading IN ('previous', 'next'))
    UNPIVOT (cell FOR name IN (
        sale_no, sale_date, vendor_ref, account_name, payee, statement_date, amount, left_to_pay, notes, net_total,
        bank_transfer
    ))
    GROUP BY statement_no, pay_date, name
)
SELECT CAST(statement_no AS BIGINT) AS statement_no, try_cast(pay_date AS DATE) AS pay_date,
    CASE WHEN count(was) = 0 THEN 'added' WHEN count(now) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(list(name ORDER BY name) FILTER (was <> now), []) AS changed_columns,
    CAST(replace(max(was) FILTER (name = 'bank_transfer'), ',', '') AS DECIMAL(29, 2)) AS old_transfer,
    CAST(replace(max(now) FILTER (name = 'bank_transfer'), ',', '') AS DECIMAL(29, 2)) AS new_transfer
FROM sides GROUP BY sides.statement_no, sides.pay_date HAVING bool_or(was IS DISTINCT FROM now)
