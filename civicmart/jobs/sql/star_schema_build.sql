-- uses: mart_keys_by_build, stg_requests, model_names
WITH model_keys AS (
    SELECT model, key_value FROM mart_keys_by_build WHERE build = 'all'
    UNION ALL
    SELECT 'stg_requests', unique_key FROM stg_requests
)
SELECT model, count(key_value) AS row_count, count(DISTINCT key_value) AS key_count,
    min(key_value) AS min_key, max(key_value) AS max_key
FROM (SELECT model FROM model_names UNION ALL SELECT 'stg_requests')
LEFT JOIN model_keys USING (model)
GROUP BY model
