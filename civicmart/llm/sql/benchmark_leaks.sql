-- The documents that have 80% of an item's distinct five-word shingles.
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT id, is_item,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM split
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared_shingles,
    count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
