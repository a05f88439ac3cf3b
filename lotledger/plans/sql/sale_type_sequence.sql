SELECT sale_type, CAST(row_number() OVER (ORDER BY min(place)) AS INT) AS type_seq, count(*) AS detail_rows
FROM (SELECT sale_type, row_number() OVER (ORDER BY sale_date NULLS FIRST, coalesce(sale_no, '')) AS place FROM paid)
GROUP BY sale_type
