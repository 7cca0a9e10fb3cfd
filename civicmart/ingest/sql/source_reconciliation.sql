-- uses: load_texts, stg_requests, timed_portal_records, source_field_names
WITH loaded AS (
    SELECT * FROM (SELECT * FROM load_texts SEMI JOIN stg_requests USING (unique_key, _loaded_at))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (unique_key, _loaded_at))))
), served AS (
    SELECT * FROM (SELECT * EXCLUDE (created_at, closed_at) FROM timed_portal_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (unique_key))))
), changed AS (
    SELECT unique_key, string_agg(column_name, ',' ORDER BY position) AS changed_fields
    FROM loaded JOIN served USING (unique_key, column_name)
    JOIN source_field_names USING (column_name)
    WHERE loaded.value IS DISTINCT FROM served.value
    GROUP BY unique_key
)
SELECT coalesce(p.unique_key, w.unique_key) AS unique_key,
    CASE WHEN w.unique_key IS NULL THEN 'missing'
        WHEN changed_fields IS NOT NULL THEN 'stale'
        WHEN p.unique_key IS NULL AND w.created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
            THEN 'withdrawn'
    END AS finding,
    changed_fields, w.status AS warehouse_status, p.status AS source_status, w._loaded_at
FROM portal_requests p
FULL JOIN stg_requests w ON w.unique_key = p.unique_key
LEFT JOIN changed c ON c.unique_key = p.unique_key
WHERE finding IS NOT NULL
