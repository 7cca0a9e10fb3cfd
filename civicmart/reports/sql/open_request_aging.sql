-- uses: stg_requests
WITH waiting AS (
    SELECT *, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS as_of,
        (epoch_us(as_of) - epoch_us(created_at)) // 86400000000 AS days
    FROM stg_requests WHERE closed_at IS NULL AND created_at <= as_of
)
SELECT agency,
    CASE WHEN days <= 1 THEN '0-1' WHEN days <= 7 THEN '2-7' WHEN days <= 30 THEN '8-30'
        WHEN days <= 90 THEN '31-90' ELSE '91+' END AS age_band,
    count(*) AS requests, count(*) FILTER (due_at < as_of) AS overdue,
    first(unique_key ORDER BY created_at, unique_key) AS oldest_key,
    min(created_at) AS oldest_created_at
FROM waiting
GROUP BY agency, age_band
