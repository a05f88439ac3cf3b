WITH placed AS (
    SELECT * REPLACE (coalesce(sale_no, '') AS sale_no),
        row_number() OVER (ORDER BY sale_date NULLS FIRST, coalesce(sale_no, '')) AS place
    FROM paid
),
marked AS (
    SELECT *, sale_no IS DISTINCT FROM lag(sale_no) OVER in_type AS starts_block, min(place) OVER in_type AS type_place
    FROM placed WINDOW in_type AS (PARTITION BY sale_type ORDER BY place)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_block) OVER (PARTITION BY sale_type ORDER BY place) AS block_seq,
        CAST(dense_rank() OVER (ORDER BY type_place) AS INT) AS type_seq
    FROM marked
)
SELECT sale_type, block_seq, type_seq, sale_no, first(sale_date ORDER BY place) AS sale_date, count(*) AS detail_rows,
    sum(round(amount, 2)) AS amount, sum(round(left_to_pay, 2)) AS left_to_pay, sum(round(net_total, 2)) AS net_total,
    sum(round(bank_transfer, 2)) AS bank_transfer
FROM numbered GROUP BY sale_type, block_seq, type_seq, sale_no
