-- uses: typed_raw_rows
WITH unreadable AS (
    SELECT unique_key, place,
        CASE WHEN created_at IS NULL THEN created_date END AS created_date,
        CASE WHEN closed_at IS NULL THEN closed_date END AS closed_date,
        CASE WHEN due_at IS NULL THEN due_date END AS due_date,
        CASE WHEN latitude_value IS NULL THEN latitude END AS latitude,
        CASE WHEN longitude_value IS NULL THEN longitude END AS longitude
    FROM typed_raw_rows
)
SELECT unique_key, column_name, raw_value, count(*) AS raw_rows,
    bool_or(place = 1) AS blocks_staging
FROM unreadable
UNPIVOT (raw_value FOR column_name IN (created_date, closed_date, due_date, latitude, longitude))
GROUP BY ALL
