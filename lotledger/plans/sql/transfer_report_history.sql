WITH reported AS (
    SELECT CAST(statement_no AS BIGINT) AS statement_no, try_cast(pay_date AS DATE) AS pay_date, count(*) AS times
    FROM run_new_cells GROUP BY 1, 2
)
SELECT e.statement_no, e.pay_date, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
    count(*) AS runs_present, max(times) AS times_reported,
    round(arg_min(bank_transfer, run_seq), 2) AS first_transfer,
    round(arg_max(bank_transfer, run_seq), 2) AS last_transfer
FROM extracts e
JOIN runs USING (run_seq)
JOIN reported r ON r.statement_no = e.statement_no AND r.pay_date IS NOT DISTINCT FROM e.pay_date
GROUP BY e.statement_no, e.pay_date
