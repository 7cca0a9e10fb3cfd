-- uses: marts_by_build
WITH mart_rows AS (
    SELECT build, 'dim_agency' AS model, json_array(*COLUMNS(* EXCLUDE (build))) AS content
    FROM agencies_by_build
    UNION ALL
    SELECT build, 'dim_complaint_type', json_array(*COLUMNS(* EXCLUDE (build)))
    FROM complaints_by_build
    UNION ALL
    SELECT build, 'dim_location', json_array(*COLUMNS(* EXCLUDE (build))) FROM locations_by_build
    UNION ALL
    SELECT build, 'fct_service_requests', json_array(*COLUMNS(* EXCLUDE (build)))
    FROM facts_by_build
), production AS (
    SELECT model, content FROM mart_rows WHERE build = 'all'
), candidate AS (
    SELECT model, content FROM mart_rows WHERE build = 'standardized'
), lost AS (
    FROM production EXCEPT ALL FROM candidate
), gained AS (
    FROM candidate EXCEPT ALL FROM production
)
SELECT model, p.row_count AS production_rows, c.row_count AS candidate_rows,
    (SELECT count(*) FROM lost WHERE lost.model = p.model) AS only_production,
    (SELECT count(*) FROM gained WHERE gained.model = p.model) AS only_candidate,
    p.failed_tests AS production_failed, c.failed_tests AS candidate_failed
FROM marts_by_build p JOIN marts_by_build c USING (model)
WHERE p.build = 'all' AND c.build = 'standardized'
