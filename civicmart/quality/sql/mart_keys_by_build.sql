-- The key of every row of every mart, as text.
-- uses: agencies_by_build, complaints_by_build, locations_by_build, dim_date, facts_by_build
SELECT build, 'dim_agency' AS model, 'agency_key' AS column_name, agency_key AS key_value
FROM agencies_by_build
UNION ALL
SELECT build, 'dim_complaint_type', 'complaint_type_key', complaint_type_key
FROM complaints_by_build
UNION ALL
SELECT build, 'dim_location', 'location_key', location_key FROM locations_by_build
UNION ALL
SELECT unnest(['all', 'earlier', 'standardized']), 'dim_date', 'date_key', date_key::VARCHAR
FROM dim_date
UNION ALL
SELECT build, 'fct_service_requests', 'service_request_key', service_request_key
FROM facts_by_build
