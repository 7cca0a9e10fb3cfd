WITH owned AS (
    SELECT unique_key, _loaded_at,
        _loaded_at = min(_loaded_at) OVER (PARTITION BY unique_key) AS is_first,
        (SELECT run_id FROM load_runs WHERE started_at <= _loaded_at
         ORDER BY started_at DESC, run_id DESC LIMIT 1) AS run_id
    FROM raw_requests
)
SELECT run_id, run_kind, snapshot_at IS NOT NULL AS finished, count(unique_key) AS raw_rows,
    count(DISTINCT _loaded_at) AS pages, count(DISTINCT unique_key) AS requests,
    count(DISTINCT unique_key) FILTER (is_first) AS new_requests
FROM load_runs LEFT JOIN owned USING (run_id)
GROUP BY ALL
