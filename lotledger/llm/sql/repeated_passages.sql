WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
),
windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN string_agg(word, ' ') OVER next_fifty END AS passage
    FROM words
    WINDOW next_fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
first_owners AS (
    SELECT passage, min(doc_id) AS first_doc_id FROM windows GROUP BY passage
),
judged AS (
    SELECT doc_id, place, word, coalesce(bool_or(first_doc_id < doc_id) OVER last_fifty, false) AS removed
    FROM windows LEFT JOIN first_owners USING (passage)
    WINDOW last_fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
