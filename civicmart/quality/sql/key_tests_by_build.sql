-- The failures of the 22 key tests in each build.
-- uses: mart_keys_by_build, foreign_keys_by_build
WITH declared AS (
    SELECT model, column_name, unnest(tests) AS test
    FROM (VALUES
        ('dim_agency', 'agency_key', ['unique', 'not_null']),
        ('dim_agency', 'agency', ['not_null']),
        ('dim_complaint_type', 'complaint_type_key', ['unique', 'not_null']),
        ('dim_complaint_type', 'complaint_type', ['not_null']),
        ('dim_location', 'location_key', ['unique', 'not_null']),
        ('dim_date', 'date_key', ['unique', 'not_null']),
        ('dim_date', 'full_date', ['not_null']),
        ('fct_service_requests', 'service_request_key', ['unique', 'not_null']),
        ('fct_service_requests', 'unique_key', ['not_null']),
        ('fct_service_requests', 'date_key', ['not_null', 'relationships']),
        ('fct_service_requests', 'agency_key', ['not_null', 'relationships']),
        ('fct_service_requests', 'complaint_type_key', ['not_null', 'relationships']),
        ('fct_service_requests', 'location_key', ['not_null', 'relationships'])
    ) AS columns(model, column_name, tests)
), cells AS (
    SELECT build, model, column_name, key_value FROM mart_keys_by_build
    UNION ALL
    SELECT build, 'fct_service_requests', column_name, key_value FROM foreign_keys_by_build
    UNION ALL
    SELECT build, 'fct_service_requests', 'unique_key', unique_key FROM facts_by_build
    UNION ALL
    SELECT build, 'dim_agency', 'agency', agency FROM agencies_by_build
    UNION ALL
    SELECT build, 'dim_complaint_type', 'complaint_type', complaint_type FROM complaints_by_build
), found AS (
    SELECT build, model, column_name, 'not_null' AS test FROM cells WHERE key_value IS NULL
    UNION ALL
    SELECT build, model, column_name, 'unique' FROM mart_keys_by_build
    GROUP BY build, model, column_name, key_value HAVING count(key_value) > 1
    UNION ALL
    SELECT build, 'fct_service_requests', column_name, 'relationships'
    FROM foreign_keys_by_build ANTI JOIN mart_keys_by_build USING (build, column_name, key_value)
    WHERE key_value IS NOT NULL
)
SELECT build, model, column_name, test, count(found.test) AS failures
FROM (SELECT unnest(['all', 'earlier', 'standardized']) AS build, * FROM declared)
LEFT JOIN found USING (build, model, column_name, test)
GROUP BY ALL
