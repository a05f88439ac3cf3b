-- The ledger's terms, stated as directly as possible and with no regard for speed.
WITH RECURSIVE
payments AS (
    SELECT *, CAST(entered_at AS DATE) AS entry_date,
        CASE
            WHEN pay_type IS NULL THEN 'untyped'
            WHEN lower(rtrim(pay_type, ' ')) = 'cheque' THEN 'cheque'
            WHEN lower(rtrim(pay_type, ' ')) IN ('contra', 'xko') THEN 'contra'
            ELSE 'transfer'
        END AS pay_kind
    FROM statement_payments
),
transfers AS (SELECT * FROM payments WHERE pay_kind = 'transfer'),
payment_days AS (
    SELECT statement_no, pay_date,
        sum(CASE WHEN pay_kind = 'cheque' THEN amount ELSE 0 END) AS cheque_total,
        sum(CASE WHEN pay_kind = 'contra' THEN amount ELSE 0 END) AS contra_total,
        sum(CASE WHEN pay_kind = 'transfer' THEN amount ELSE 0 END) AS bank_transfer,
        count(*) AS entries, max(entered_at) AS last_entered
    FROM payments GROUP BY statement_no, pay_date
),
vendors AS (
    SELECT *,
        nullif(trim(regexp_replace(lower(account_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name_key,
        nullif(trim(regexp_replace(lower(payee), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS payee_key
    FROM (
        SELECT client_ref AS vendor_ref, payee_name AS payee,
            coalesce(nullif(trim(company_name, ' '), ''), trim(title || ' ' || first_name || ' ' || surname, ' '))
                AS account_name
        FROM client_accounts
    )
),
holds AS (
    SELECT statement_no, regexp_matches(
        string_split_regex(
            regexp_replace(lower(coalesce(notes, '')), '\s+', ' ', 'g'),
            '\b(hold (lifted|released|removed)|(release|off|no|not on|no longer on|do not) hold|do not withhold)\b'
        )[-1],
        '\b(hold|withhold|withheld|payment held|stop payment|do not pay)\b'
    ) AS on_hold
    FROM vendor_statements
),
routes AS (
    SELECT route_key, array_to_string(recipients, ', ') AS recipients
    FROM report_routes WHERE list_count(recipients) > 0
),
merged_statements AS (
    SELECT *, CAST(NULL AS BIGINT) AS last_edit_id FROM vendor_statements ANTI JOIN statement_edits USING (statement_no)
    UNION ALL BY NAME
    SELECT * EXCLUDE (edit_id, edited_at, is_deleted), edit_id AS last_edit_id FROM statement_edits
    QUALIFY row_number() OVER (PARTITION BY statement_no ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT is_deleted
),
statement_changes AS (
    SELECT statement_no, edited_at, edit_id,
        CASE WHEN is_deleted IS NOT TRUE THEN struct_pack(
            sale_id, vendor_ref, statement_date_text, total, left_to_pay, notes, vendor_charges, vendor_charges_vat
        ) END AS state
    FROM (SELECT * FROM vendor_statements UNION BY NAME SELECT * FROM statement_edits)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY statement_no ORDER BY edited_at NULLS FIRST, edit_id)
),
versions AS (
    SELECT statement_no, CAST(count(state) OVER history AS INT) AS version_no, edited_at AS valid_from,
        lead(edited_at) OVER history AS valid_to, state.*
    FROM statement_changes
    WINDOW history AS (PARTITION BY statement_no ORDER BY edited_at NULLS FIRST, edit_id)
    QUALIFY state IS NOT NULL
),
-- Statements both as stored and as edited.
either_statements AS (
    SELECT false AS edited, * FROM vendor_statements
    UNION ALL BY NAME
    SELECT true AS edited, * EXCLUDE (last_edit_id) FROM merged_statements
),
typed_dates AS (
    SELECT statement_date_text,
        CAST(CASE
            WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                THEN try_strptime(split_part(typed, ' ', 1), '%d/%m/%Y')
            WHEN regexp_full_match(typed, '\d\d?(-\d\d?-|\.\d\d?\.| [A-Za-z]+ )\d{4}')
                THEN try_strptime(typed, ['%d-%m-%Y', '%d.%m.%Y', '%d %b %Y', '%d %B %Y'])
            WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') THEN try_strptime(typed, '%Y-%m-%d')
        END AS DATE) AS statement_date
    FROM (SELECT DISTINCT statement_date_text, trim(statement_date_text, ' ') AS typed FROM either_statements)
    WHERE typed NOT LIKE '%0000%'
),
either_items AS (
    SELECT side.edited, l.statement_no, l.lot_no, l.hammer, s.sale_id, s.vendor_ref, o.lot_no IS NOT NULL AS matched,
        o.hammer_ex_vat, o.hammer_vat, o.commission_ex_vat, o.commission_vat, o.vat_id, v.vat_shown_separately
    FROM statement_lines l
    JOIN (SELECT unnest([false, true]) AS edited) side ON true
    LEFT JOIN either_statements s ON s.statement_no = l.statement_no AND s.edited = side.edited
    LEFT JOIN auction_lots o ON o.sale_id = s.sale_id AND o.lot_no = CASE WHEN l.hammer > 0.005 THEN l.lot_no END
    LEFT JOIN vat_rates v ON v.vat_id = o.vat_id
),
either_lot_sums AS (
    SELECT edited, statement_no, sum(hammer_ex_vat) AS goods, sum(hammer_vat) AS goods_vat,
        sum(hammer_ex_vat) FILTER (hammer_vat <> 0) AS hammer_liable,
        sum(hammer_ex_vat) FILTER (hammer_vat = 0) AS hammer_not_liable,
        sum(CASE WHEN vat_shown_separately <> 0 THEN commission_ex_vat ELSE 0 END) AS separated,
        sum(CASE WHEN vat_shown_separately <> 0 THEN commission_vat ELSE 0 END) AS separated_vat,
        sum(CASE WHEN vat_shown_separately = 0 THEN commission_ex_vat ELSE 0 END) AS unseparated,
        sum(CASE WHEN vat_shown_separately = 0 THEN commission_vat ELSE 0 END) AS unseparated_vat
    FROM either_items GROUP BY edited, statement_no
),
either_described AS (
    SELECT s.*, d.statement_date, a.sale_no, a.sale_date, a.sale_id IS NOT NULL AS has_auction,
        substring(coalesce(a.sale_no, ''), 1, 2) AS sale_type,
        lower(rtrim(a.sale_no, ' ')) IN ('to010100', 'pm281299') AS is_standing,
        v.account_name, v.payee, t.* EXCLUDE (edited, statement_no),
        goods + goods_vat - (separated + separated_vat + vendor_charges + vendor_charges_vat) AS net_total
    FROM either_statements s
    LEFT JOIN typed_dates d ON d.statement_date_text = s.statement_date_text
    LEFT JOIN auctions a ON a.sale_id = s.sale_id
    LEFT JOIN vendors v ON v.vendor_ref = s.vendor_ref
    LEFT JOIN either_lot_sums t ON t.statement_no = s.statement_no AND t.edited = s.edited
),
statements AS (SELECT * EXCLUDE (edited) FROM either_described WHERE NOT edited),
items AS (SELECT * EXCLUDE (edited) FROM either_items WHERE NOT edited),
lot_sums AS (SELECT * EXCLUDE (edited) FROM either_lot_sums WHERE NOT edited),
runs AS (SELECT *, row_number() OVER (ORDER BY run_date, run_id) AS run_seq FROM report_runs),
-- Every way in which a job looks at the ledger: as of which day, with which payments, before or after the edits.
readings AS (
    SELECT *, CAST(NULL AS BIGINT) AS run_seq FROM (VALUES
        ('whole', DATE '2024-06-30', DATE '9999-12-31', false),
        ('previous', DATE '2024-05-31', DATE '2024-05-31', false),
        ('current', DATE '2024-06-30', DATE '2024-06-30', false),
        ('edited', DATE '2024-06-30', DATE '9999-12-31', true),
        ('next', DATE '2024-07-07', DATE '9999-12-31', true)
    ) AS fixed (reading, as_of, entered_by, edited)
    UNION ALL
    SELECT 'run', run_date, run_date, false, run_seq FROM runs
),
extracts AS (
    SELECT reading, run_seq, sale_no, sale_date, vendor_ref, account_name, payee, statement_no, statement_date,
        total AS amount, left_to_pay, replace(replace(notes, chr(10), ''), chr(13), ' ') AS notes, net_total,
        pay_date, bank_transfer
    FROM (
        SELECT r.*, statement_no, pay_date, sum(amount) AS bank_transfer
        FROM transfers JOIN readings r ON entry_date <= entered_by GROUP BY ALL
    )
    JOIN either_described USING (statement_no, edited)
    WHERE total > 0 AND (sale_date <= as_of OR is_standing) AND statement_date > as_of - 180 AND bank_transfer <> 0
),
paid AS (
    SELECT * EXCLUDE (reading, run_seq), substring(coalesce(sale_no, ''), 1, 2) AS sale_type
    FROM extracts WHERE reading = 'whole'
),
cells AS (
    SELECT reading, run_seq, coalesce(CAST(COLUMNS(* EXCLUDE (reading, run_seq)) AS VARCHAR), '')
    FROM (
        SELECT * REPLACE (
            strftime(statement_date, '%d %b %Y') AS statement_date,
            format('{:,.2f}', round(amount, 2)) AS amount,
            format('{:,.2f}', round(left_to_pay, 2)) AS left_to_pay,
            format('{:,.2f}', round(net_total, 2)) AS net_total,
            format('{:,.2f}', round(bank_transfer, 2)) AS bank_transfer
        ) FROM extracts
    )
),
run_cells AS (SELECT * EXCLUDE (reading) FROM cells WHERE reading = 'run'),
run_new_cells AS (SELECT * FROM run_cells EXCEPT SELECT * REPLACE (run_seq + 1 AS run_seq) FROM run_cells),
new_rows AS (
    SELECT * REPLACE (
        try_cast(replace(amount, ',', '') AS DECIMAL(29, 2)) AS amount,
        try_cast(replace(left_to_pay, ',', '') AS DECIMAL(29, 2)) AS left_to_pay,
        try_cast(replace(net_total, ',', '') AS DECIMAL(29, 2)) AS net_total,
        try_cast(replace(bank_transfer, ',', '') AS DECIMAL(29, 2)) AS bank_transfer
    ), substring(sale_no, 1, 2) AS sale_type
    FROM (
        SELECT * EXCLUDE (reading, run_seq) FROM cells WHERE reading = 'current'
        EXCEPT SELECT * EXCLUDE (reading, run_seq) FROM cells WHERE reading = 'previous'
    )
),
-- New rows in report order, each with the number of its block within its sale type.
details AS (
    SELECT *, CAST(sum(starts_block) OVER (PARTITION BY sale_type ORDER BY place) AS BIGINT) AS block_seq
    FROM (
        SELECT *, CAST(sale_no IS DISTINCT FROM lag(sale_no) OVER (PARTITION BY sale_type ORDER BY place) AS INT)
            AS starts_block
        FROM (
            SELECT *, row_number() OVER (ORDER BY sale_date, sale_no, CAST(statement_no AS BIGINT), pay_date) AS place
            FROM new_rows
        )
    )
),
blocks AS (
    SELECT sale_type, max(place) AS place, block_seq = max(block_seq) OVER (PARTITION BY sale_type) AS is_last,
        concat('Subtotal:,,,,,,,', sum(amount), ',', sum(left_to_pay), ',,', sum(net_total), ',,', sum(bank_transfer))
            AS record
    FROM details GROUP BY sale_type, block_seq
),
records AS (
    SELECT row_number() OVER (ORDER BY type_place, place, step) AS position,
        row_number() OVER (PARTITION BY sale_type ORDER BY place, step) AS type_position, sale_type, row_kind, record
    FROM (
        SELECT sale_type, place, 0 AS step, 'detail' AS row_kind,
            array_to_string([
                CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE c END
                FOR c IN [
                    sale_no, sale_date, vendor_ref, account_name, payee, statement_no, statement_date, concat(amount),
                    concat(left_to_pay), notes, concat(net_total), pay_date, concat(bank_transfer)
                ]
            ], ',') AS record
        FROM details
        UNION ALL SELECT sale_type, place, 1, 'subtotal', record FROM blocks
        UNION ALL SELECT sale_type, place, 2, 'spacer', repeat('-,', 12) || '-' FROM blocks WHERE NOT is_last
        UNION ALL SELECT sale_type, place, 2, 'separator', repeat('~~~~~~,', 13) || '~~~~~~' FROM blocks WHERE is_last
    )
    JOIN (SELECT sale_type, min(place) AS type_place FROM details GROUP BY sale_type) USING (sale_type)
)
