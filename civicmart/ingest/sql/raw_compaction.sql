-- uses: load_texts
WITH packed AS (
    SELECT unique_key, _loaded_at, struct_pack(*COLUMNS(* EXCLUDE (_loaded_at))) AS fields
    FROM load_texts
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY _loaded_at)
        - row_number() OVER (PARTITION BY fields ORDER BY _loaded_at) AS stretch
    FROM packed
)
SELECT unnest(fields), min(_loaded_at) AS _loaded_at, max(_loaded_at) AS last_loaded_at,
    count(*) AS loads
FROM stretches
GROUP BY fields, stretch
