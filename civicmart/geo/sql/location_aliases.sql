-- Spreads the least location of each site, one link at a time.
-- uses: dim_location, stg_requests, standardized_requests, placed_requests
WITH RECURSIVE members AS (
    SELECT borough, incident_zip, incident_address, location_key, unique_key,
        dense_rank() OVER (ORDER BY borough, incident_zip, incident_address) AS id
    FROM dim_location JOIN stg_requests USING (borough, incident_zip, incident_address)
), spellings AS (
    SELECT DISTINCT id, s.borough, s.incident_zip, s.incident_address
    FROM members JOIN standardized_requests s USING (unique_key)
), points AS (
    SELECT DISTINCT id, latitude, longitude FROM members JOIN placed_requests USING (unique_key)
), links AS (
    SELECT a.id, b.id AS other
    FROM spellings a JOIN spellings b USING (borough, incident_zip, incident_address)
    UNION
    SELECT a.id, b.id FROM points a JOIN points b USING (latitude, longitude)
), reached AS (
    SELECT id, id AS origin FROM spellings
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT borough, incident_zip, incident_address, min(location_key) OVER site AS site_key,
    count(*) OVER site AS site_locations, (sum(count(*)) OVER site)::BIGINT AS site_requests
FROM members JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
GROUP BY borough, incident_zip, incident_address, location_key, origin
WINDOW site AS (PARTITION BY origin)
