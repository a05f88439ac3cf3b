SELECT statement_no, total, format('{:,.2f}', round(total, 2)) AS shown FROM vendor_statements
