-- uses: mart_keys_by_build, keyed_requests
WITH shared AS (
    SELECT model, column_name, key_value, count(*) AS members
    FROM mart_keys_by_build WHERE build = 'all' GROUP BY ALL HAVING count(*) > 1
), used AS (
    SELECT column_name, key_value, count(*) AS requests
    FROM keyed_requests
    UNPIVOT (key_value FOR column_name IN (agency_key, complaint_type_key, location_key))
    WHERE build = 'all'
    GROUP BY ALL
)
SELECT model, key_value, members, requests FROM shared JOIN used USING (column_name, key_value)
