-- uses: marts_by_build
WITH attempts AS (
    SELECT CASE build WHEN 'earlier' THEN 1 ELSE 2 END::BIGINT AS build_no, *,
        model = 'fct_service_requests' AND bool_or(model LIKE 'dim%' AND failed_tests > 0)
            OVER (PARTITION BY build) AS skipped
    FROM marts_by_build
    WHERE build IN ('earlier', 'all')
)
SELECT build_no, model,
    CASE WHEN skipped THEN 'skipped' WHEN failed_tests > 0 THEN 'failed' ELSE 'passed' END
        AS outcome,
    CASE WHEN NOT skipped THEN failed_tests END AS failed_tests,
    last_value(CASE WHEN NOT skipped THEN row_count END IGNORE NULLS)
        OVER (PARTITION BY model ORDER BY build_no) AS published_rows
FROM attempts
