-- uses: stored_versions
SELECT status AS from_status, next_status AS to_status, count(*) AS transitions,
    count(DISTINCT unique_key) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY status) AS share,
    avg(epoch_us(next_from) - epoch_us(valid_from)) / 3600000000 AS avg_hours
FROM stored_versions
WHERE next_from IS NOT NULL
GROUP BY status, next_status
