SELECT CAST(date_trunc('quarter', statement_date) AS DATE) AS quarter_start, vat_id, vat_shown_separately,
    count(*) AS lots,
    coalesce(sum(hammer_ex_vat) FILTER (i.hammer_vat <> 0), 0) AS hammer_liable,
    coalesce(sum(hammer_ex_vat) FILTER (i.hammer_vat = 0), 0) AS hammer_not_liable,
    coalesce(sum(i.hammer_vat), 0) AS hammer_vat,
    coalesce(sum(i.commission_ex_vat), 0) AS commission_ex_vat,
    coalesce(sum(i.commission_vat), 0) AS commission_vat
FROM items i JOIN statements USING (statement_no) WHERE matched GROUP BY 1, 2, 3
