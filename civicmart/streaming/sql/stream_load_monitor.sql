SELECT date_trunc('hour', _loaded_at) AS window_start, count(*) AS raw_rows,
    count(DISTINCT unique_key) AS requests,
    count(*) FILTER (created_date || agency || complaint_type || descriptor || borough
        || incident_zip || incident_address IS NULL) AS incomplete_rows,
    max(_loaded_at) AS newest_load
FROM raw_requests
GROUP BY window_start
