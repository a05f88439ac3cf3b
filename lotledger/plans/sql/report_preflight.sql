SELECT statement_no, 'unreadable_date' AS problem, statement_date_text AS detail
FROM statements WHERE statement_date_text IS NOT NULL AND statement_date IS NULL
UNION SELECT CAST(statement_no AS BIGINT), 'empty_left_to_pay', NULL FROM new_rows WHERE left_to_pay IS NULL
UNION SELECT CAST(statement_no AS BIGINT), 'empty_net_total', NULL FROM new_rows WHERE net_total IS NULL
UNION SELECT CAST(statement_no AS BIGINT), 'no_route', sale_type FROM new_rows ANTI JOIN routes ON route_key = sale_type
