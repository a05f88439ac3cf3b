SELECT statement_no, goods, goods_vat, separated AS commission, separated_vat AS commission_vat, net_total
FROM statements
