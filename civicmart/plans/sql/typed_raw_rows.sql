-- Every raw row with its times and coordinates read, and its place among the request's rows.
SELECT
    *,
    CASE WHEN regexp_full_match(
        COLUMNS('^(created|closed|due)_date$'),
        ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)? *'
    ) THEN TRY_CAST(trim(COLUMNS('^(created|closed|due)_date$'), ' ') AS TIMESTAMPTZ)
    END AS "\1_at",
    CASE WHEN regexp_full_match(
        COLUMNS('^(latitude|longitude)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
    ) AND isfinite(TRY_CAST(COLUMNS('^(latitude|longitude)$') AS DOUBLE))
    THEN TRY_CAST(COLUMNS('^(latitude|longitude)$') AS DOUBLE)
    END AS "\1_value",
    row_number() OVER (
        PARTITION BY unique_key
        ORDER BY _loaded_at DESC, created_date DESC, closed_date DESC, agency DESC,
            agency_name DESC, complaint_type DESC, descriptor DESC, address_type DESC,
            intersection_street_1 DESC, intersection_street_2 DESC, location_type DESC,
            incident_zip DESC, incident_address DESC, landmark DESC, city DESC, status DESC,
            due_date DESC, resolution_description DESC, resolution_action_updated_date DESC,
            community_board DESC, council_district DESC, borough DESC, latitude DESC,
            longitude DESC
    ) AS place
FROM raw_requests
