-- The validity of each version after the snapshot of 1 April.
-- uses: stored_versions, requests_after_daily_run
SELECT h.unique_key, h.valid_from,
    coalesce(h.valid_to, CASE WHEN s.unique_key IS NOT NULL AND s.status IS DISTINCT FROM h.status
        THEN TIMESTAMPTZ '2026-04-01 06:30:00+00' END) AS valid_to
FROM stored_versions h LEFT JOIN requests_after_daily_run s ON s.unique_key = h.unique_key
UNION ALL
SELECT unique_key, TIMESTAMPTZ '2026-04-01 06:30:00+00', NULL
FROM requests_after_daily_run s
ANTI JOIN stored_versions h ON h.unique_key = s.unique_key AND h.valid_to IS NULL
    AND h.status IS NOT DISTINCT FROM s.status
