SELECT statement_no, sale_type AS route_key, recipients, recipients IS NOT NULL AS routed
FROM statements LEFT JOIN routes ON routes.route_key = sale_type
