-- uses: dashboard_view
WITH placed AS (
    SELECT *, unnest([10, 100, 1000])::BIGINT AS cells_per_degree
    FROM dashboard_view
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), counts AS (
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
        floor(longitude * cells_per_degree)::BIGINT AS cell_x, complaint_type, count(*) AS n,
        count(*) FILTER (NOT is_resolved) AS waiting
    FROM placed GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x, sum(n)::BIGINT AS requests,
    sum(waiting)::BIGINT AS open_requests,
    first(complaint_type ORDER BY n DESC, complaint_type) AS top_complaint_type
FROM counts
GROUP BY cells_per_degree, cell_y, cell_x
