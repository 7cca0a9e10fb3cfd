-- uses: stg_requests
WITH judged AS (
    SELECT *, CASE WHEN closed_at <= due_at THEN 'on time' WHEN closed_at > due_at THEN 'late'
        WHEN due_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'overdue' ELSE 'not due' END AS kind
    FROM stg_requests WHERE due_at IS NOT NULL
)
SELECT agency, CAST(date_trunc('month', due_at) AS DATE) AS due_month,
    count(*) FILTER (kind = 'on time') AS on_time, count(*) FILTER (kind = 'late') AS late,
    count(*) FILTER (kind = 'overdue') AS overdue, count(*) FILTER (kind = 'not due') AS not_due,
    on_time / nullif(on_time + late + overdue, 0) AS on_time_share,
    avg(epoch_us(closed_at) - epoch_us(due_at)) FILTER (kind = 'late') / 3600000000
        AS avg_hours_late
FROM judged
GROUP BY agency, due_month
