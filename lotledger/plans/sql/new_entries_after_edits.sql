SELECT *, EXISTS (
    SELECT 1 FROM cells WHERE reading = 'whole' AND statement_no = n.statement_no AND pay_date = n.pay_date
) AS reported_before
FROM (
    SELECT * EXCLUDE (reading, run_seq) FROM cells WHERE reading = 'edited'
    EXCEPT SELECT * EXCLUDE (reading, run_seq) FROM cells WHERE reading = 'whole'
) n
