-- uses: stored_versions
WITH timed AS (SELECT *, TIMESTAMPTZ '2025-12-01 00:00:00+00' AS instant FROM stored_versions)
SELECT unique_key, status, valid_from,
    (epoch_us(instant) - epoch_us(valid_from)) // 3600000000 AS hours_in_status,
    unique_key IN (SELECT unique_key FROM timed WHERE valid_from > instant) AS changed_later
FROM timed
WHERE valid_from <= instant AND coalesce(valid_to > instant, true)
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY unique_key)
