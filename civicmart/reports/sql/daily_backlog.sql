-- Checks every request against every day.
-- uses: shown_requests
WITH cases AS (
    SELECT agency, full_date AS opened_on, CAST(closed_at AS DATE) AS closed_on
    FROM shown_requests WHERE coalesce(closed_at >= created_at, true)
), case_days AS (
    SELECT *, CAST(unnest((
        SELECT generate_series(min(opened_on), max(opened_on), INTERVAL 1 DAY) FROM cases
    )) AS DATE) AS full_date
    FROM cases
), judged AS (
    SELECT *, opened_on <= full_date AND coalesce(closed_on > full_date, true) AS waits
    FROM case_days
)
SELECT agency, full_date, count(*) FILTER (opened_on = full_date) AS opened,
    count(*) FILTER (closed_on = full_date) AS closed, count(*) FILTER (waits) AS backlog,
    avg(full_date - opened_on) FILTER (waits) AS avg_age_days
FROM judged
GROUP BY agency, full_date
