-- uses: parsed_pages
WITH offsets AS (
    SELECT pull_id, list(page_offset) AS present FROM parsed_pages WHERE accepted GROUP BY pull_id
)
SELECT pull_id, count(*) AS responses,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (http_status = 200 AND NOT accepted) AS rejected,
    coalesce(sum(len(items)) FILTER (accepted), 0)::BIGINT AS records,
    bool_or(CASE WHEN accepted AND len(items) < page_limit
        THEN list_has_all(present, range(0, page_offset, page_limit)) ELSE false END) AS is_complete
FROM parsed_pages LEFT JOIN offsets USING (pull_id)
GROUP BY pull_id
