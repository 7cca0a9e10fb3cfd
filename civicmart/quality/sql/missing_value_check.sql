-- uses: stg_requests
WITH staged AS (
    SELECT unique_key, column_name, value
    FROM (SELECT * REPLACE (created_at::VARCHAR AS created_at) FROM stg_requests)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        agency, complaint_type, descriptor, borough, incident_zip, incident_address, created_at
    ))
), known AS (
    SELECT unique_key, column_name, first(value ORDER BY _loaded_at DESC, value DESC) AS last_known
    FROM (SELECT *, created_date AS created_at FROM raw_requests)
    UNPIVOT (value FOR column_name IN (
        agency, complaint_type, descriptor, borough, incident_zip, incident_address, created_at
    ))
    GROUP BY ALL
)
SELECT unique_key, column_name, last_known
FROM staged LEFT JOIN known USING (unique_key, column_name)
WHERE value IS NULL
