-- Takes every snapshot of every request.
-- uses: staged_loads
WITH seen AS (
    SELECT unique_key, status, created_at, _loaded_at, snapshot_at AS valid_from
    FROM staged_loads
    JOIN (SELECT DISTINCT snapshot_at FROM load_runs) ON _loaded_at <= snapshot_at
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY unique_key, snapshot_at)
), changes AS (
    SELECT * FROM seen
    QUALIFY lag([status]) OVER (PARTITION BY unique_key ORDER BY valid_from)
        IS DISTINCT FROM [status]
)
SELECT unique_key, status, created_at, _loaded_at,
    md5(unique_key || '-' || epoch_us(valid_from)) AS status_key, valid_from,
    lead(valid_from) OVER (PARTITION BY unique_key ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
