-- uses: timed_portal_records, source_reconciliation
WITH records AS (
    SELECT created_at, finding
    FROM timed_portal_records LEFT JOIN source_reconciliation USING (unique_key)
)
SELECT days::BIGINT AS lookback_days, count(created_at) AS fetched,
    count(*) FILTER (finding = 'missing') AS missing_fetched,
    count(*) FILTER (finding = 'stale') AS stale_fetched,
    (SELECT count(finding) FROM records) - count(finding) AS left_behind,
    count(finding) / nullif((SELECT count(finding) FROM records), 0) AS coverage
FROM unnest([1, 2, 7, 14, 30, 90]) AS lookbacks(days)
LEFT JOIN records ON CAST(created_at AS DATE) >= DATE '2026-04-01' - days
GROUP BY days
