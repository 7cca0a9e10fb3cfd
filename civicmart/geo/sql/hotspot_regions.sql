-- Spreads the least cell of each region, one step at a time.
-- uses: placed_requests
WITH RECURSIVE cells AS (
    SELECT floor(latitude * 1000)::BIGINT AS cell_y, floor(longitude * 1000)::BIGINT AS cell_x,
        count(*) AS requests
    FROM placed_requests GROUP BY ALL
), busy AS (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS id
    FROM cells WHERE requests >= (SELECT avg(requests) FROM cells)
), touching AS (
    SELECT a.id, b.id AS other
    FROM busy a JOIN busy b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reached AS (
    SELECT id, id AS origin FROM busy
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id) WHERE origin < other
)
SELECT cell_y, cell_x, requests, arg_min(cell_y, id) OVER region AS region_y,
    arg_min(cell_x, id) OVER region AS region_x, count(*) OVER region AS region_cells,
    (sum(requests) OVER region)::BIGINT AS region_requests
FROM busy JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
WINDOW region AS (PARTITION BY origin)
