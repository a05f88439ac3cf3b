WITH laid_out AS (
    SELECT statement_no, pay_date, bank_transfer,
        sum(abs(bank_transfer)) OVER (ORDER BY statement_no, pay_date NULLS FIRST) AS cumulative
    FROM paid
),
points AS (SELECT unnest(generate_series(50000, CAST(max(cumulative) AS BIGINT) + 1, 100000)) AS point FROM laid_out)
SELECT laid_out.*, count(*) AS hits
FROM laid_out JOIN points ON point > cumulative - abs(bank_transfer) AND point <= cumulative
GROUP BY ALL
