-- uses: shown_requests
WITH slots AS (
    SELECT agency, full_date, day_of_week, hour(created_at) AS hour_of_day, count(*) AS n
    FROM shown_requests GROUP BY ALL
)
SELECT agency, day_of_week, hour_of_day, sum(n)::BIGINT AS requests,
    sum(n) / sum(sum(n)) OVER (PARTITION BY agency) AS share, max(n) AS peak_requests
FROM slots
GROUP BY agency, day_of_week, hour_of_day
