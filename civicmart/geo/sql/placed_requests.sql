-- The staged requests whose own coordinates are valid.
-- uses: stg_requests
SELECT * FROM stg_requests
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
