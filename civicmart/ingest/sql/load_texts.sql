-- The raw text of the row that counts for each request and load time.
-- uses: request_loads
SELECT * EXCLUDE (created_at, closed_at, due_at, latitude_value, longitude_value, place)
FROM request_loads
