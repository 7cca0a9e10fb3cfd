-- uses: keyed_requests
SELECT build, location_key, borough, incident_zip, incident_address, city, latitude, longitude
FROM keyed_requests
QUALIFY row_number() OVER (
    PARTITION BY build, borough, incident_zip, incident_address
    ORDER BY latitude DESC, longitude DESC, city DESC
) = 1
