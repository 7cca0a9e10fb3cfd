-- uses: key_tests_by_build
SELECT * EXCLUDE (build), failures = 0 AS passed FROM key_tests_by_build WHERE build = 'all'
