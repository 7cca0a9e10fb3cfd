-- uses: timed_portal_records
SELECT CAST(created_at AS DATE) AS created_day,
    CASE WHEN created_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'
        THEN TIMESTAMPTZ '2026-04-01 06:00:00+00'
        ELSE TIMESTAMPTZ '2026-04-01 07:00:00+00' END AS _loaded_at,
    count(*) AS raw_rows, count(DISTINCT unique_key) AS requests
FROM timed_portal_records
WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY ALL
