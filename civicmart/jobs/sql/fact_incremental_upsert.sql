-- uses: facts_by_build
WITH earlier AS (
    SELECT DISTINCT * EXCLUDE (build) FROM facts_by_build WHERE build = 'earlier'
), later AS (
    SELECT DISTINCT * EXCLUDE (build) FROM facts_by_build WHERE build = 'all'
)
SELECT *, 'unchanged' AS change_kind FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, if(unique_key IN (SELECT unique_key FROM earlier), 'updated', 'inserted')
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (unique_key)
