WITH numbered AS (
    SELECT unique_key, created_date,
        row_number() OVER (ORDER BY created_date NULLS LAST, unique_key) - 1 AS n
    FROM portal_requests
)
SELECT unique_key, created_date, n // 3000 * 3000 AS page_offset, n % 3000 + 1 AS page_position,
    count(*) OVER (PARTITION BY n // 3000) AS page_records
FROM numbered
