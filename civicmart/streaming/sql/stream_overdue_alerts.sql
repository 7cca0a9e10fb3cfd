-- uses: staged_loads
WITH spells AS (
    SELECT *, greatest(_loaded_at, due_at) AS alert_at,
        lead(_loaded_at) OVER (PARTITION BY unique_key ORDER BY _loaded_at) AS next_load
    FROM staged_loads
)
SELECT unique_key, alert_at, agency, due_at, (
    SELECT min(c._loaded_at) FROM staged_loads c
    WHERE c.unique_key = s.unique_key AND c._loaded_at > s.alert_at AND c.closed_at IS NOT NULL
) AS cleared_at
FROM spells s
WHERE closed_at IS NULL AND due_at IS NOT NULL AND coalesce(alert_at < next_load, true)
    AND alert_at <= (SELECT max(_loaded_at) FROM raw_requests)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY alert_at) = 1
