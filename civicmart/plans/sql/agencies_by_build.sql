-- uses: keyed_requests
SELECT DISTINCT build, agency_key, agency, agency_name FROM keyed_requests
