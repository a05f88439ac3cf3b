SELECT statement_no, vendor_ref, account_name, payee FROM statements
