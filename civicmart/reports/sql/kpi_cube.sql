-- uses: dashboard_view
SELECT month_start, borough, agency, complaint_type, count(*) AS requests,
    count(*) FILTER (is_resolved) AS resolved, avg(resolution_time_hours) AS avg_resolution_hours,
    count(DISTINCT location) AS locations
FROM (
    SELECT *, CAST(date_trunc('month', full_date) AS DATE) AS month_start,
        [borough, incident_zip, incident_address] AS location
    FROM dashboard_view
)
GROUP BY CUBE (month_start, borough, agency, complaint_type)
HAVING count(*) > 0
