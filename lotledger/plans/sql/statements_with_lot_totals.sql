SELECT statement_no, goods, goods_vat, hammer_liable, hammer_not_liable, separated, separated_vat, unseparated,
    unseparated_vat
FROM statements
