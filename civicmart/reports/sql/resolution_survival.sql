-- uses: stg_requests
WITH durations AS (
    SELECT agency, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS as_of,
        coalesce(closed_at <= as_of, false) AS is_closed,
        (epoch_us(if(is_closed, closed_at, as_of)) - epoch_us(created_at)) // 86400000000
            AS age_days
    FROM stg_requests WHERE created_at <= as_of AND coalesce(closed_at >= created_at, true)
), steps AS (
    SELECT agency, age_days,
        (sum(count(*)) OVER (PARTITION BY agency ORDER BY age_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_closed) AS closed, count(*) FILTER (NOT is_closed) AS censored
    FROM durations GROUP BY agency, age_days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY age_days) AS still_open
FROM steps
