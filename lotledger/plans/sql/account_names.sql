SELECT vendor_ref AS client_ref, account_name FROM vendors
