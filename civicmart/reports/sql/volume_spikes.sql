-- uses: dashboard_view
WITH counts AS (
    SELECT borough, complaint_type, full_date, count(*) AS requests FROM dashboard_view GROUP BY ALL
), judged AS (
    SELECT *, (
        SELECT coalesce(sum(p.requests), 0) / 4 FROM counts p
        WHERE p.borough = c.borough AND p.complaint_type = c.complaint_type
            AND c.full_date - p.full_date IN (7, 14, 21, 28)
    ) AS expected
    FROM counts c
    WHERE full_date - (SELECT min(full_date) FROM counts) >= 28
)
SELECT *, (requests - expected) / sqrt(expected + 1) AS score FROM judged WHERE score >= 3
