-- The source fields of each portal record, with its creation and closing times read.
SELECT
    * EXCLUDE (intake_channel, geo_point),
    CASE WHEN regexp_full_match(
        COLUMNS('^(created|closed)_date$'),
        ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)? *'
    ) THEN TRY_CAST(trim(COLUMNS('^(created|closed)_date$'), ' ') AS TIMESTAMPTZ) END AS "\1_at"
FROM portal_requests
