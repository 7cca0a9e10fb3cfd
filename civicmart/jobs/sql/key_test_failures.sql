-- Keys are never null and the fact is joined to its dimensions, so only these tests can fail.
-- uses: mart_keys_by_build, dim_agency, dim_complaint_type
SELECT model, column_name, 'unique' AS test, key_value AS value, key_value AS row_key,
    count(*) AS row_count
FROM mart_keys_by_build WHERE build = 'all' GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'dim_agency', 'agency', 'not_null', NULL, agency_key, 1 FROM dim_agency WHERE agency IS NULL
UNION ALL
SELECT 'dim_complaint_type', 'complaint_type', 'not_null', NULL, complaint_type_key, 1
FROM dim_complaint_type WHERE complaint_type IS NULL
