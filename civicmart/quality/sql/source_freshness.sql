WITH scopes AS (
    SELECT 'agency' AS scope, agency, max(_loaded_at) AS newest_load
    FROM raw_requests GROUP BY agency
    UNION ALL
    SELECT 'source', NULL, max(_loaded_at) FROM raw_requests
)
SELECT *,
    (epoch_us(TIMESTAMPTZ '2026-04-01 06:00:00+00') - epoch_us(newest_load)) // 1000000
        AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 604800 THEN 'error'
        WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS state
FROM scopes
