SELECT vendor_ref, count(*) AS statements, count(*) FILTER (left_to_pay > 0) AS open_statements,
    coalesce(sum(total), 0) AS total, coalesce(sum(left_to_pay), 0) AS left_to_pay
FROM merged_statements GROUP BY vendor_ref
