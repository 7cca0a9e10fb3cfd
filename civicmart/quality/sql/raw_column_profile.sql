-- uses: source_field_names
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM raw_requests
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (_loaded_at))))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT AS blank_rows,
    count(value) AS distinct_values, max(length(value)) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM source_field_names LEFT JOIN counts USING (column_name)
GROUP BY column_name
