SELECT statement_no, replace(replace(notes, chr(10), ''), chr(13), ' ') AS notes FROM vendor_statements
