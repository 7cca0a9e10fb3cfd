-- uses: key_tests_by_build, facts_by_build
WITH builds(build, build_no) AS (VALUES ('earlier', 1::BIGINT), ('all', 2)), results AS (
    SELECT build_no, model, column_name, test, failures
    FROM key_tests_by_build JOIN builds USING (build)
    UNION ALL
    SELECT build_no, 'fct_service_requests', 'resolution_time_hours', 'non_negative',
        count(*) FILTER (resolution_time_hours < 0)
    FROM builds LEFT JOIN facts_by_build USING (build) GROUP BY build_no
), compared AS (
    SELECT *, max(failures) OVER (PARTITION BY build_no) = 0 AS build_passed,
        lag(failures, 1, 0) OVER (PARTITION BY model, column_name, test ORDER BY build_no) AS earlier
    FROM results
)
SELECT * EXCLUDE (earlier),
    CASE WHEN failures > 0 THEN if(earlier > 0, 'standing', 'raised')
         WHEN earlier > 0 THEN 'cleared' END AS alert
FROM compared
