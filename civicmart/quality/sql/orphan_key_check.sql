-- uses: foreign_keys_by_build, mart_keys_by_build
SELECT column_name, key_value, count(*) AS fact_rows, min(unique_key) AS first_request
FROM (SELECT * FROM foreign_keys_by_build WHERE build = 'all')
ANTI JOIN (SELECT * FROM mart_keys_by_build WHERE build = 'earlier') USING (column_name, key_value)
GROUP BY ALL
