SELECT statement_no, hammer_liable, hammer_not_liable FROM lot_sums
