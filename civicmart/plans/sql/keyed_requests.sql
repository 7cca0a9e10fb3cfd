-- Staged requests with their keys and measures, for three builds: from all loads, from the loads
-- before 12 March, and with standardised spellings.
-- uses: staged_loads, stg_requests, standardized_requests
WITH builds AS (
    SELECT 'all' AS build, * FROM stg_requests
    UNION ALL
    SELECT 'standardized', * FROM standardized_requests
    UNION ALL
    SELECT 'earlier', * FROM staged_loads
    WHERE _loaded_at < TIMESTAMPTZ '2026-03-12 00:00:00+00'
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY unique_key)
)
SELECT
    *,
    '_dbt_utils_surrogate_key_null_' AS absent,
    md5(unique_key) AS service_request_key,
    CAST(created_at AS DATE) AS full_date,
    CASE WHEN year(created_at) BETWEEN 2010 AND 2029
        THEN CAST(strftime(CAST(created_at AS DATE), '%Y%m%d') AS BIGINT) END AS date_key,
    md5(coalesce(agency, absent)) AS agency_key,
    md5(coalesce(complaint_type, absent) || '-' || coalesce(descriptor, absent))
        AS complaint_type_key,
    md5(coalesce(borough, absent) || '-' || coalesce(incident_zip, absent) || '-'
        || coalesce(incident_address, absent)) AS location_key,
    (epoch_us(closed_at) - epoch_us(created_at)) // 3600000000 AS resolution_time_hours,
    closed_at IS NOT NULL AS is_resolved,
    agency || complaint_type || descriptor || borough || incident_zip || incident_address
        IS NOT NULL AND date_key IS NOT NULL AS is_complete
FROM builds
