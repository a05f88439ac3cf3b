WITH per_statement AS (
    SELECT s.*,
        (SELECT count(*) FROM statement_lines WHERE statement_no = s.statement_no AND hammer > 0.005) AS sold,
        (SELECT sum(cheque_total) FROM payment_days WHERE statement_no = s.statement_no) AS by_cheque,
        (SELECT sum(contra_total) FROM payment_days WHERE statement_no = s.statement_no) AS by_contra,
        (SELECT sum(bank_transfer) FROM payment_days WHERE statement_no = s.statement_no) AS by_transfer
    FROM statements s
)
SELECT vendor_ref, account_name, count(*) AS statements, min(statement_date) AS first_date,
    max(statement_date) AS last_date, CAST(sum(sold) AS BIGINT) AS sold_lines, coalesce(sum(total), 0) AS total,
    coalesce(sum(left_to_pay), 0) AS left_to_pay, coalesce(sum(by_cheque), 0) AS cheque_total,
    coalesce(sum(by_contra), 0) AS contra_total, coalesce(sum(by_transfer), 0) AS bank_transfer
FROM per_statement GROUP BY vendor_ref, account_name
