-- uses: keyed_requests
SELECT service_request_key, unique_key, date_key, agency_key, complaint_type_key, location_key,
    resolution_time_hours, is_resolved, 1::BIGINT AS request_count
FROM keyed_requests
WHERE build = 'all'
