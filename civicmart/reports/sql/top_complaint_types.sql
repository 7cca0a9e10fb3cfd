-- uses: dashboard_view
SELECT row_number() OVER (ORDER BY count(*) DESC, complaint_type) AS place, complaint_type,
    count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM dashboard_view
GROUP BY complaint_type
QUALIFY place <= 10
