-- uses: shown_requests
SELECT * EXCLUDE (created_at, closed_at) FROM shown_requests
