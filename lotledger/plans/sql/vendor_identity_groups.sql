WITH RECURSIVE stars AS (
    SELECT vendor_ref AS a, min(vendor_ref) OVER (PARTITION BY name_key) AS b FROM vendors WHERE name_key IS NOT NULL
    UNION SELECT vendor_ref, min(vendor_ref) OVER (PARTITION BY payee_key) FROM vendors WHERE payee_key IS NOT NULL
),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached AS (
    SELECT vendor_ref AS client_ref, vendor_ref AS origin FROM vendors
    UNION SELECT b, origin FROM reached JOIN links ON a = client_ref WHERE origin < b
)
SELECT client_ref, min(origin) AS group_ref, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY client_ref
