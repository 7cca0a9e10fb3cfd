-- uses: requests_after_daily_run, history_after_daily_run, dim_date
SELECT 'status_history' AS model, count(*) AS row_count,
    count(*) FILTER (valid_from = TIMESTAMPTZ '2026-04-01 06:30:00+00') AS new_rows,
    count(*) FILTER (valid_to = TIMESTAMPTZ '2026-04-01 06:30:00+00') AS closed_rows
FROM history_after_daily_run
UNION ALL
SELECT 'stg_requests', count(*),
    count(*) FILTER (_loaded_at = TIMESTAMPTZ '2026-04-01 06:00:00+00'), NULL
FROM requests_after_daily_run
UNION ALL
SELECT 'dim_agency', count(DISTINCT [agency, agency_name]), NULL, NULL
FROM requests_after_daily_run
UNION ALL
SELECT 'dim_complaint_type', count(DISTINCT [complaint_type, descriptor]), NULL, NULL
FROM requests_after_daily_run
UNION ALL
SELECT 'dim_location', count(DISTINCT [borough, incident_zip, incident_address]), NULL, NULL
FROM requests_after_daily_run
UNION ALL
SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
UNION ALL
SELECT 'fct_service_requests', coalesce(sum(fact_rows), 0)::BIGINT, NULL, NULL
FROM requests_after_daily_run
