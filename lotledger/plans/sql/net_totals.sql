SELECT statement_no, goods + goods_vat - separated - separated_vat AS proceeds, vendor_charges, vendor_charges_vat,
    net_total
FROM statements
