-- uses: stg_requests, typed_raw_rows, timed_portal_records
WITH enlarged AS (
    SELECT *, false AS appended FROM typed_raw_rows
    UNION ALL BY NAME
    SELECT *, true AS appended,
        unnest([TIMESTAMPTZ '2026-04-01 06:00:00+00', '2026-04-01 07:00:00+00']) AS _loaded_at
    FROM timed_portal_records WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), staged AS (
    SELECT *, count(*) OVER requests AS raw_rows,
        count(*) FILTER (appended) OVER requests AS appended_rows
    FROM enlarged WINDOW requests AS (PARTITION BY unique_key)
    QUALIFY row_number() OVER (
        PARTITION BY unique_key
        ORDER BY _loaded_at DESC, created_date DESC, closed_date DESC, agency DESC,
            agency_name DESC, complaint_type DESC, descriptor DESC, address_type DESC,
            intersection_street_1 DESC, intersection_street_2 DESC, location_type DESC,
            incident_zip DESC, incident_address DESC, landmark DESC, city DESC, status DESC
    ) = 1
)
SELECT unique_key, raw_rows, appended_rows, earlier.status AS previous_status, staged.status,
    staged.closed_at, staged._loaded_at
FROM staged LEFT JOIN stg_requests earlier USING (unique_key)
