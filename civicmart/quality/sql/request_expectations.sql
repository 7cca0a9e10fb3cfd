-- uses: stg_requests
WITH verdicts AS (
    SELECT unique_key,
        status NOT IN ('Open', 'Assigned', 'In Progress', 'Pending', 'Closed') AS status_unknown,
        NOT regexp_full_match(incident_zip, '[0-9]{5}') AS zip_format,
        latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
            OR (latitude = 0 AND longitude = 0) AS coordinates_range,
        list_count([latitude, longitude]) = 1 AS coordinates_half,
        closed_at < created_at AS closed_before_created,
        due_at < created_at AS due_before_created,
        status = 'Closed' AND closed_at IS NULL AS closed_without_time
    FROM stg_requests
)
SELECT unique_key, rule_name
FROM verdicts UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (unique_key))))
WHERE broken
