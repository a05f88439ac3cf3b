SELECT client_ref, trim(coalesce(company_name, ''), ' ') AS company_name FROM client_accounts
