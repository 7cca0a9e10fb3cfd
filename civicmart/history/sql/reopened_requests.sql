-- uses: stored_versions
WITH marked AS (
    SELECT unique_key, status, valid_from, lower(trim(status, ' ')) = 'closed' AS is_closed
    FROM stored_versions WHERE status IS NOT NULL
), steps AS (
    SELECT *, NOT is_closed
        AND lag(is_closed) OVER (PARTITION BY unique_key ORDER BY valid_from) AS reopens
    FROM marked
)
SELECT unique_key, count(*) FILTER (reopens) AS reopenings,
    min(valid_from) FILTER (reopens) AS first_reopened_at,
    last(is_closed ORDER BY valid_from) AS closed_again,
    string_agg(status, ' > ' ORDER BY valid_from) AS status_path
FROM steps
GROUP BY unique_key
HAVING reopenings > 0
