-- uses: keyed_requests, fct_service_requests
WITH fates AS (
    SELECT agency,
        CASE WHEN agency IS NULL THEN 'agency'
            WHEN borough || incident_zip || incident_address IS NULL THEN 'location'
            WHEN date_key IS NULL THEN 'date'
            WHEN complaint_type || descriptor IS NULL THEN 'complaint'
        END AS lost,
        (SELECT count(*) FROM fct_service_requests f WHERE f.unique_key = r.unique_key) AS copies
    FROM keyed_requests r
    WHERE build = 'all'
)
SELECT agency, count(*) AS staged,
    count(*) FILTER (lost = 'agency') AS lost_agency,
    count(*) FILTER (lost = 'location') AS lost_location,
    count(*) FILTER (lost = 'date') AS lost_date,
    count(*) FILTER (lost = 'complaint') AS lost_complaint,
    count(*) FILTER (lost IS NULL) AS kept,
    sum(copies)::BIGINT AS fact_rows
FROM fates
GROUP BY agency
