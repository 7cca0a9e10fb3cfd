-- The fact of each build, with all four joins spelled out.
-- uses: keyed_requests, agencies_by_build, complaints_by_build, locations_by_build, dim_date
SELECT build, r.service_request_key, r.unique_key, d.date_key, a.agency_key,
    c.complaint_type_key, l.location_key, r.resolution_time_hours, r.is_resolved
FROM keyed_requests r
JOIN agencies_by_build a USING (build, agency)
JOIN complaints_by_build c USING (build, complaint_type, descriptor)
JOIN locations_by_build l USING (build, borough, incident_zip, incident_address)
JOIN dim_date d USING (full_date)
