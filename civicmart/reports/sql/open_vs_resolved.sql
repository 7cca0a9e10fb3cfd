-- uses: dashboard_view
SELECT is_resolved, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM dashboard_view
GROUP BY is_resolved
