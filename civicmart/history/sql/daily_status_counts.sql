-- uses: stored_versions
WITH covering AS (
    SELECT CAST(midnight AS DATE) - 1 AS full_date, status
    FROM generate_series(
        TIMESTAMPTZ '2025-10-02 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00', INTERVAL 1 DAY
    ) AS days(midnight)
    JOIN stored_versions ON valid_from <= midnight AND coalesce(valid_to > midnight, true)
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY midnight, unique_key)
)
SELECT full_date, status, count(*) AS requests FROM covering GROUP BY ALL
