-- uses: dashboard_view
SELECT agency,
    row_number() OVER (PARTITION BY agency ORDER BY count(*) DESC, complaint_type) AS place,
    complaint_type, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY agency) AS share
FROM dashboard_view
GROUP BY agency, complaint_type
QUALIFY place <= 3
