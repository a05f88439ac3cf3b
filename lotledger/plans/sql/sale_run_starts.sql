SELECT sale_type, sale_date, sale_no, max(sale_date) FILTER (starts_block) OVER in_type AS first_date
FROM (
    SELECT *, sale_no IS DISTINCT FROM lag(sale_no) OVER (PARTITION BY sale_type ORDER BY sale_date, sale_no)
        AS starts_block
    FROM (SELECT DISTINCT substring(sale_no, 1, 2) AS sale_type, sale_date, sale_no FROM cells WHERE reading = 'whole')
)
WINDOW in_type AS (PARTITION BY sale_type ORDER BY sale_date, sale_no)
