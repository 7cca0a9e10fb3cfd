-- uses: typed_raw_rows
WITH calls AS (
    SELECT DISTINCT unique_key, borough, incident_zip, incident_address, complaint_type, created_at,
        [borough, incident_zip, incident_address, complaint_type] AS subject
    FROM typed_raw_rows
    WHERE list_count(subject) = 4 AND created_at IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY subject ORDER BY created_at) AS gap
    FROM calls
), bursts AS (
    SELECT *, count(*) FILTER (gap > 6 * 3600000000)
        OVER (PARTITION BY subject ORDER BY created_at) AS burst
    FROM gaps
)
SELECT borough, incident_zip, incident_address, complaint_type, min(created_at) AS first_call,
    max(created_at) AS last_call, count(*) AS calls
FROM bursts
GROUP BY borough, incident_zip, incident_address, complaint_type, burst
HAVING count(*) >= 3
