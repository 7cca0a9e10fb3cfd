-- The source fields in table order.
SELECT column_name, row_number() OVER () AS position
FROM (DESCRIBE raw_requests)
WHERE column_name <> '_loaded_at'
