SELECT statement_no, goods, goods_vat FROM lot_sums
