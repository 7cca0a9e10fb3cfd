-- uses: parsed_pages, source_field_names
WITH fields AS (
    SELECT page_id, fetched_at, field.key AS field_name,
        CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(field.type)
        END AS json_type
    FROM (SELECT page_id, fetched_at, unnest(items) AS item FROM parsed_pages),
        LATERAL json_each(item) AS field
)
SELECT field_name, json_type, count(*) AS records, count(DISTINCT page_id) AS pages,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field_name IN (SELECT column_name FROM source_field_names) AS in_schema
FROM fields
GROUP BY field_name, json_type
