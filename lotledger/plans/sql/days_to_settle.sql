WITH paid_by AS (
    SELECT statement_no, pay_date, sum(amount) OVER (PARTITION BY statement_no ORDER BY pay_date) AS so_far
    FROM statement_payments WHERE pay_date IS NOT NULL AND amount IS NOT NULL
),
waits AS (
    SELECT sale_type, statement_date,
        CAST(min(greatest(pay_date - statement_date, 0)) FILTER (so_far >= total - 0.005) AS INT) AS wait
    FROM statements LEFT JOIN paid_by USING (statement_no)
    WHERE total > 0 AND statement_date IS NOT NULL GROUP BY statement_no, sale_type, statement_date
)
SELECT sale_type, CAST(date_trunc('month', statement_date) AS DATE) AS statement_month, count(*) AS statements,
    count(wait) AS settled,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_days,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_days,
    max(wait) AS max_days
FROM waits GROUP BY 1, 2
