SELECT *, left_to_pay - (total - paid) AS difference,
    CASE WHEN difference IS NULL THEN 'not_comparable' WHEN difference > 0 THEN 'overstated' ELSE 'understated' END
        AS status
FROM (
    SELECT statement_no, vendor_ref, total, left_to_pay, coalesce(sum(amount), 0) AS paid
    FROM vendor_statements LEFT JOIN statement_payments USING (statement_no) GROUP BY ALL
)
WHERE difference IS NULL OR abs(difference) > 0.005
