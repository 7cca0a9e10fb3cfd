-- uses: keyed_requests
SELECT DISTINCT build, complaint_type_key, complaint_type, descriptor FROM keyed_requests
