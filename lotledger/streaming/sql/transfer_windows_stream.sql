SELECT coalesce(sale_type, '') AS sale_type, period_start, count(*) AS transfers,
    count(*) FILTER (amount < 0) AS reversals, sum(amount) AS bank_transfer, max(amount) AS largest
FROM (SELECT *, entry_date - CAST(unnest(range(7)) AS INT) AS period_start FROM transfers WHERE amount IS NOT NULL)
LEFT JOIN statements USING (statement_no)
GROUP BY 1, 2
