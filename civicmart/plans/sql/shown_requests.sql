-- The dashboard view with each request's staged times.
-- uses: keyed_requests, dim_agency, dim_location, dim_date
SELECT r.unique_key, r.agency,
    (SELECT max(a.agency_name) FROM dim_agency a WHERE a.agency = r.agency) AS agency_name,
    r.complaint_type, r.descriptor, borough, incident_zip, incident_address,
    l.city, l.latitude, l.longitude, d.* EXCLUDE (date_key),
    r.resolution_time_hours, r.is_resolved, 1::BIGINT AS request_count, r.created_at, r.closed_at
FROM keyed_requests r
JOIN dim_location l USING (borough, incident_zip, incident_address)
JOIN dim_date d ON d.full_date = r.full_date
WHERE r.build = 'all' AND r.is_complete
