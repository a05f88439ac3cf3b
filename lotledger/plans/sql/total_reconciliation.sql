SELECT statement_no, total, net_total, total - net_total AS difference,
    CASE
        WHEN difference IS NULL THEN 'not_comparable'
        WHEN abs(difference + coalesce(unseparated, 0) + coalesce(unseparated_vat, 0)) <= 0.005
            THEN 'unseparated_commission'
        ELSE 'unexplained'
    END AS status
FROM statements WHERE difference IS NULL OR abs(difference) > 0.005
