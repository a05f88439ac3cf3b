SELECT statement_no, CAST(pay_date AS VARCHAR) AS pay_date,
    printf(
        '%s %2d %d %7s', strftime(entered_at, '%b'), day(entered_at), year(entered_at), strftime(entered_at, '%-I:%M%p')
    ) AS entered_at
FROM statement_payments
