-- uses: shown_requests
SELECT unique_key, agency, created_at, closed_at, resolution_time_hours
FROM shown_requests
WHERE closed_at <= created_at - INTERVAL 1 HOUR
