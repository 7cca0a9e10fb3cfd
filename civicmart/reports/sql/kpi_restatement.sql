-- uses: keyed_requests
SELECT full_date, borough,
    count(*) FILTER (build = 'earlier') AS requests_before,
    count(*) FILTER (build = 'all') AS requests_after,
    count(closed_at) FILTER (build = 'earlier') AS resolved_before,
    count(closed_at) FILTER (build = 'all') AS resolved_after,
    coalesce(sum(resolution_time_hours) FILTER (build = 'earlier'), 0)::BIGINT AS hours_before,
    coalesce(sum(resolution_time_hours) FILTER (build = 'all'), 0)::BIGINT AS hours_after
FROM keyed_requests
WHERE is_complete AND full_date < DATE '2026-03-12'
GROUP BY full_date, borough
HAVING (requests_before, resolved_before, hours_before)
    <> (requests_after, resolved_after, hours_after)
