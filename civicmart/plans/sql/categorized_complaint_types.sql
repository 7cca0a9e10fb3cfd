-- uses: keyed_requests
WITH members AS (
    SELECT complaint_type_key, complaint_type, descriptor, count(*) AS requests,
        (SELECT min(m.category) FROM complaint_categories m
         WHERE m.complaint_type = r.complaint_type) AS mapped
    FROM keyed_requests r
    WHERE build = 'all'
    GROUP BY complaint_type_key, complaint_type, descriptor
)
SELECT complaint_type_key, complaint_type, descriptor, coalesce(mapped, 'Other') AS category,
    mapped IS NOT NULL AS is_mapped, requests
FROM members
