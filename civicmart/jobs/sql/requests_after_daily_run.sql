-- Staging after the run of 1 April has appended its pull, with each request's rows in the fact.
-- uses: typed_raw_rows, timed_portal_records
WITH enlarged AS (
    SELECT * FROM typed_raw_rows
    UNION ALL BY NAME
    SELECT *, TIMESTAMPTZ '2026-04-01 06:00:00+00' AS _loaded_at
    FROM timed_portal_records WHERE created_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
), staged AS (
    SELECT *, count(*) OVER (PARTITION BY unique_key) AS raw_rows,
        coalesce(year(created_at) BETWEEN 2010 AND 2029, false) AND agency || complaint_type
            || descriptor || borough || incident_zip || incident_address IS NOT NULL AS is_complete
    FROM enlarged
    QUALIFY row_number() OVER (
        PARTITION BY unique_key
        ORDER BY _loaded_at DESC, created_date DESC, closed_date DESC, agency DESC,
            agency_name DESC, complaint_type DESC, descriptor DESC, address_type DESC,
            intersection_street_1 DESC, intersection_street_2 DESC, location_type DESC,
            incident_zip DESC, incident_address DESC, landmark DESC, city DESC, status DESC,
            due_date DESC, resolution_description DESC, resolution_action_updated_date DESC,
            community_board DESC, council_district DESC, borough DESC
    ) = 1
)
SELECT *,
    if(is_complete, count(DISTINCT [agency_name]) OVER (PARTITION BY agency), 0) AS fact_rows,
    if(is_complete, (epoch_us(closed_at) - epoch_us(created_at)) // 3600000000, NULL)
        AS resolution_time_hours
FROM staged
