-- The rows and the failed tests of each mart in each build.
-- uses: key_tests_by_build, mart_keys_by_build
SELECT build, model, count(*) FILTER (failures > 0) AS failed_tests,
    (SELECT count(*) FROM mart_keys_by_build k WHERE k.build = t.build AND k.model = t.model)
        AS row_count
FROM key_tests_by_build t
GROUP BY build, model
