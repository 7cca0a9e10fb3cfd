-- The columns of license_findings that follow from the three base notices alone.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest([CASE
        WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
    END FOR i IN range(1, len(words) + 1)]) AS label
    FROM split
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
