-- uses: load_texts
SELECT unique_key, _loaded_at, lag(_loaded_at) OVER loads AS previous_loaded_at, column_name,
    lag(new_value) OVER loads AS old_value, new_value
FROM load_texts
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (unique_key, _loaded_at))))
WINDOW loads AS (PARTITION BY unique_key, column_name ORDER BY _loaded_at)
QUALIFY previous_loaded_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
