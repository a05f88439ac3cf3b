SELECT statement_no, pay_date, pay_kind, size AS amount, positives AS payments, negatives AS reversals,
    size * (positives - negatives - 1) AS excess, first_entered, last_entered
FROM (
    SELECT statement_no, pay_date, pay_kind, abs(amount) AS size, count(*) FILTER (amount > 0) AS positives,
        count(*) FILTER (amount < 0) AS negatives, min(entered_at) AS first_entered, max(entered_at) AS last_entered
    FROM payments WHERE statement_no IS NOT NULL AND pay_date IS NOT NULL AND amount <> 0 GROUP BY ALL
)
WHERE positives - negatives >= 2
