SELECT *, sum(amount) OVER (PARTITION BY pay_month, pay_kind ORDER BY known_month) AS restated_total
FROM (
    SELECT CAST(date_trunc('month', pay_date) AS DATE) AS pay_month, pay_kind,
        greatest(pay_month, CAST(date_trunc('month', entered_at) AS DATE)) AS known_month,
        count(*) AS entries, sum(amount) AS amount
    FROM payments WHERE pay_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
