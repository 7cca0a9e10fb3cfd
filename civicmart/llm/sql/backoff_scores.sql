-- Each word under the trigram counts of all other documents, with a backoff of 0.4.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), contexts AS (
    SELECT *, lag(word) OVER along AS second, lag(word, 2) OVER along AS third
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS singles,
        count(second) OVER (PARTITION BY word, second)
            - count(second) OVER (PARTITION BY word, second, doc_id) AS pairs,
        count(third) OVER (PARTITION BY word, second, third)
            - count(third) OVER (PARTITION BY word, second, third, doc_id) AS triples
    FROM contexts
), scored AS (
    SELECT doc_id, least(place, 3) - sign(singles) - sign(pairs) - sign(triples) AS backoffs,
        CASE WHEN triples > 0 THEN triples / lag(pairs) OVER along
             WHEN pairs > 0 THEN pairs / lag(singles) OVER along
             WHEN singles > 0 THEN singles / total
             ELSE 1 / (total + 1) END AS frequency
    FROM counts WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(frequency * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
