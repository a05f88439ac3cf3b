SELECT statement_no, separated, separated_vat, unseparated, unseparated_vat FROM lot_sums
