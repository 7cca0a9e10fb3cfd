-- uses: staged_loads
WITH changes AS (
    SELECT * FROM staged_loads
    QUALIFY lag([status]) OVER (PARTITION BY unique_key ORDER BY _loaded_at)
        IS DISTINCT FROM [status]
)
SELECT unique_key, status, created_at, _loaded_at,
    md5(unique_key || '-' || epoch_us(_loaded_at)) AS status_key, _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY unique_key ORDER BY _loaded_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
