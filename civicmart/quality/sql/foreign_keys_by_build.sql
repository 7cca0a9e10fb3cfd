-- The four foreign keys of every fact row, as text.
-- uses: facts_by_build
SELECT build, unique_key, column_name, key_value
FROM (SELECT * REPLACE (date_key::VARCHAR AS date_key) FROM facts_by_build)
UNPIVOT INCLUDE NULLS (
    key_value FOR column_name IN (date_key, agency_key, complaint_type_key, location_key)
)
