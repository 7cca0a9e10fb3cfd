-- uses: shown_requests
SELECT r.unique_key, complaint_type, e.unique_key AS previous_key,
    (epoch_us(r.created_at) - epoch_us(e.closed_at)) // 3600000000 AS gap_hours
FROM shown_requests r
JOIN shown_requests e USING (borough, incident_zip, incident_address, complaint_type)
WHERE e.closed_at >= e.created_at AND e.closed_at < r.created_at
    AND epoch_us(r.created_at) - epoch_us(e.closed_at) <= 720 * 3600000000
QUALIFY row_number() OVER (
    PARTITION BY r.unique_key ORDER BY e.closed_at DESC, e.unique_key DESC
) = 1
