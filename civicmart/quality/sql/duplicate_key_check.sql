WITH packed AS (
    SELECT unique_key, _loaded_at, struct_pack(*COLUMNS(* EXCLUDE (_loaded_at))) AS fields,
        _loaded_at = max(_loaded_at) OVER (PARTITION BY unique_key) AS is_latest
    FROM raw_requests
)
SELECT unique_key, count(*) AS raw_rows, count(DISTINCT _loaded_at) AS loads,
    count(DISTINCT fields) AS variants,
    count(DISTINCT fields) FILTER (is_latest) > 1 AS latest_is_tied
FROM packed
GROUP BY unique_key
HAVING count(*) > 1
