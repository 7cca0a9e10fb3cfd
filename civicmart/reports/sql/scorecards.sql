-- uses: dashboard_view
SELECT count(*) AS total_requests, avg(resolution_time_hours) AS avg_resolution_hours,
    count(DISTINCT agency) AS agencies
FROM dashboard_view
