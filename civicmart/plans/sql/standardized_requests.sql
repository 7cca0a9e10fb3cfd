-- DuckDB maps letters one to one, so the sharp s is spelled out first.
-- uses: stg_requests
SELECT unique_key,
    upper(replace(trim(COLUMNS(* EXCLUDE (
        unique_key, latitude, longitude, created_at, closed_at, due_at, _loaded_at
    )), ' '), 'ß', 'ss')),
    latitude, longitude, created_at, closed_at, due_at, _loaded_at
FROM stg_requests
