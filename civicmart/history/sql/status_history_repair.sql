-- uses: stored_versions
WITH numbered AS (
    SELECT *, count_if(previous_from IS NULL OR status IS DISTINCT FROM previous_status)
        OVER (PARTITION BY unique_key ORDER BY valid_from) AS stretch
    FROM stored_versions
), firsts AS (
    SELECT *, sum(copies) OVER stretches AS folded
    FROM numbered WINDOW stretches AS (PARTITION BY unique_key, stretch)
    QUALIFY valid_from = min(valid_from) OVER stretches
), chained AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY unique_key ORDER BY valid_from) AS ends
    FROM firsts
)
SELECT unique_key, status, created_at, _loaded_at, status_key, valid_from, ends AS valid_to,
    ends IS NULL AS is_current, folded::BIGINT AS stored_rows,
    folded > 1 OR chained.valid_to IS DISTINCT FROM ends AS repaired
FROM chained
