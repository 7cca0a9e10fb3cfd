-- uses: locations_by_build
WITH members AS (
    SELECT *, json_array(borough, incident_zip, incident_address) AS member FROM locations_by_build
), earlier AS (
    SELECT * EXCLUDE (build) FROM members WHERE build = 'earlier'
), later AS (
    SELECT * EXCLUDE (build) FROM members WHERE build = 'all'
)
SELECT * EXCLUDE (member),
    if(member IN (SELECT member FROM earlier), 'updated', 'inserted') AS change_kind
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT * EXCLUDE (member), 'deleted' FROM earlier ANTI JOIN later USING (member)
