WITH daily AS (
    SELECT CAST(_loaded_at AS DATE) AS load_day, column_name, count(*) AS raw_rows,
        count(*) - count(value) AS null_rows
    FROM raw_requests
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        created_date, agency, complaint_type, descriptor, borough, incident_zip, incident_address
    ))
    GROUP BY ALL
)
SELECT d.load_day, d.column_name, d.raw_rows, d.null_rows,
    sum(b.null_rows) / sum(b.raw_rows) AS baseline_share,
    coalesce(d.null_rows >= 5
        AND d.null_rows * sum(b.raw_rows) > 2 * sum(b.null_rows) * d.raw_rows, false) AS alert
FROM daily d
LEFT JOIN daily b ON b.column_name = d.column_name AND d.load_day - b.load_day BETWEEN 1 AND 7
GROUP BY d.load_day, d.column_name, d.raw_rows, d.null_rows
