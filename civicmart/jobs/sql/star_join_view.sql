-- uses: fct_service_requests, dim_agency, dim_complaint_type, dim_location
SELECT unique_key, agency, agency_name, complaint_type, descriptor, l.* EXCLUDE (location_key),
    d.* EXCLUDE (date_key), resolution_time_hours, is_resolved, 1::BIGINT AS request_count
FROM fct_service_requests
JOIN dim_agency USING (agency_key)
JOIN dim_complaint_type USING (complaint_type_key)
JOIN dim_location l USING (location_key)
JOIN dim_date d USING (date_key)
