-- uses: timed_portal_records
SELECT * EXCLUDE (created_at, closed_at), TIMESTAMPTZ '2026-04-01 06:00:00+00' AS _loaded_at
FROM timed_portal_records
WHERE created_at >= TIMESTAMPTZ '2026-03-12 00:00:00+00'
