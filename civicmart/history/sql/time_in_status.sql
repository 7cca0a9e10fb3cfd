-- uses: stored_versions, stg_requests
WITH lengths AS (
    SELECT s.agency, h.status, unique_key, greatest(
        epoch_us(least(valid_to, next_from, TIMESTAMPTZ '2026-01-01 00:00:00+00'))
            - epoch_us(valid_from), 0) / 3600000000 AS hours
    FROM stored_versions h LEFT JOIN stg_requests s USING (unique_key)
)
SELECT agency, status, count(*) AS versions, count(DISTINCT unique_key) AS requests,
    sum(hours) AS total_hours, max(hours) AS max_hours, total_hours / requests AS hours_per_request
FROM lengths
GROUP BY agency, status
