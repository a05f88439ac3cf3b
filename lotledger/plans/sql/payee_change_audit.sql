SELECT later.statement_no, later.version_no, later.valid_from AS changed_at,
    earlier.vendor_ref AS old_vendor_ref, later.vendor_ref AS new_vendor_ref,
    former.payee AS old_payee, latter.payee AS new_payee, (former.payee_key = latter.payee_key) IS TRUE AS same_payee,
    (
        SELECT coalesce(sum(amount), 0) FROM transfers t
        WHERE t.statement_no = later.statement_no AND entered_at <= later.valid_from
    ) AS transferred_before,
    later.left_to_pay
FROM versions later
JOIN versions earlier ON earlier.statement_no = later.statement_no AND earlier.version_no = later.version_no - 1
LEFT JOIN vendors former ON former.vendor_ref = earlier.vendor_ref
LEFT JOIN vendors latter ON latter.vendor_ref = later.vendor_ref
WHERE earlier.vendor_ref IS DISTINCT FROM later.vendor_ref
