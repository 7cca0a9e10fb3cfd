-- Each request as staging would show it after each of its loads.
-- uses: request_loads
SELECT unique_key, agency, agency_name, complaint_type, descriptor, borough, incident_zip,
    incident_address, city, community_board, council_district, status,
    latitude_value AS latitude, longitude_value AS longitude, created_at, closed_at, due_at,
    _loaded_at
FROM request_loads
