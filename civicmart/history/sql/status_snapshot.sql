-- uses: stored_versions, stg_requests
WITH merged AS (
    SELECT h.unique_key, h.status, h.created_at, h._loaded_at, h.status_key, h.valid_from,
        coalesce(h.valid_to, CASE WHEN s.unique_key IS NOT NULL
            AND s.status IS DISTINCT FROM h.status THEN TIMESTAMPTZ '2026-04-01 06:30:00+00' END)
            AS valid_to
    FROM stored_versions h LEFT JOIN stg_requests s ON s.unique_key = h.unique_key
    UNION ALL
    SELECT unique_key, status, created_at, _loaded_at,
        md5(unique_key || '-' || epoch_us(TIMESTAMPTZ '2026-04-01 06:30:00+00')),
        TIMESTAMPTZ '2026-04-01 06:30:00+00', NULL
    FROM stg_requests s
    ANTI JOIN stored_versions h ON h.unique_key = s.unique_key AND h.valid_to IS NULL
        AND h.status IS NOT DISTINCT FROM s.status
)
SELECT *, valid_to IS NULL AS is_current FROM merged
