-- DuckDB's levenshtein counts bytes, so a slip is stated by dropping one code point.
WITH names AS (SELECT name_key AS name, count(*) AS accounts FROM vendors WHERE name_key IS NOT NULL GROUP BY 1),
shortened AS (
    SELECT name, dropped, substring(name, 1, dropped - 1) || substring(name, dropped + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS dropped FROM names)
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM shortened a JOIN shortened b USING (dropped, rest) WHERE a.name < b.name
    UNION SELECT least(name, rest), greatest(name, rest) FROM shortened
)
SELECT name_a, name_b, a.accounts AS accounts_a, b.accounts AS accounts_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
