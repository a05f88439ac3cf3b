WITH RECURSIVE numbered AS (
    SELECT statement_no, vendor_ref, statement_date, total,
        row_number() OVER (PARTITION BY vendor_ref ORDER BY statement_date, statement_no) AS step
    FROM statements WHERE vendor_ref IS NOT NULL AND total IS NOT NULL AND statement_date IS NOT NULL
),
carried AS (
    SELECT *, CAST(0 AS DECIMAL(29, 4)) AS debt_before FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, greatest(c.debt_before - c.total, 0)
    FROM carried c JOIN numbered n ON n.vendor_ref = c.vendor_ref AND n.step = c.step + 1
)
SELECT * EXCLUDE (step), greatest(total - debt_before, 0) AS payable, greatest(debt_before - total, 0) AS debt_after
FROM carried
