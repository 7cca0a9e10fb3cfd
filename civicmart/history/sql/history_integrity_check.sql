-- uses: stored_versions
WITH verdicts AS (
    SELECT unique_key, valid_from,
        valid_to <= valid_from AS empty_interval,
        valid_to IS NULL AND next_from IS NOT NULL AS unclosed,
        valid_to > next_from AS "overlap",
        valid_to < next_from AS gap,
        next_from IS NULL AND valid_to IS NOT NULL AS no_current,
        previous_from IS NOT NULL AND status IS NOT DISTINCT FROM previous_status AS no_change,
        copies > 1 AS repeated
    FROM stored_versions
)
SELECT unique_key, valid_from, problem
FROM verdicts UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (unique_key, valid_from))))
WHERE found
