SELECT statement_no, total, format('{:,.2f}', round(total, 2)) AS shown, round(total, 2) AS counted
FROM vendor_statements
