SELECT statement_no, statement_date, strftime(statement_date, '%d %b %Y') AS shown,
    CASE WHEN statement_date IS NOT NULL THEN 'ok' WHEN statement_date_text IS NULL THEN 'missing' ELSE 'unreadable' END
        AS status
FROM statements
