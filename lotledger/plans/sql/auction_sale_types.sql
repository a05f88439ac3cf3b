SELECT *, substring(coalesce(sale_no, ''), 1, 2) AS sale_type FROM auctions
