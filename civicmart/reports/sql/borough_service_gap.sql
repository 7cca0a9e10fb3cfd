-- uses: dashboard_view
WITH cases AS (
    SELECT borough, resolution_time_hours AS hours,
        avg(resolution_time_hours) OVER (PARTITION BY complaint_type, descriptor) AS usual
    FROM dashboard_view WHERE resolution_time_hours >= 0
)
SELECT borough, count(*) AS resolved, avg(hours) AS actual_hours, avg(usual) AS expected_hours,
    actual_hours / nullif(expected_hours, 0) AS service_ratio
FROM cases
GROUP BY borough
