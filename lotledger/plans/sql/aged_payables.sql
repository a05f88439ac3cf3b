SELECT vendor_ref, account_name, count(*) AS statements,
    coalesce(sum(left_to_pay) FILTER (days <= 30), 0) AS days_0_30,
    coalesce(sum(left_to_pay) FILTER (days BETWEEN 31 AND 60), 0) AS days_31_60,
    coalesce(sum(left_to_pay) FILTER (days BETWEEN 61 AND 90), 0) AS days_61_90,
    coalesce(sum(left_to_pay) FILTER (days BETWEEN 91 AND 180), 0) AS days_91_180,
    coalesce(sum(left_to_pay) FILTER (days > 180), 0) AS days_over_180,
    coalesce(sum(left_to_pay) FILTER (days IS NULL), 0) AS undated,
    sum(left_to_pay) AS owed
FROM (SELECT *, DATE '2024-06-30' - statement_date AS days FROM statements WHERE left_to_pay > 0)
GROUP BY vendor_ref, account_name
