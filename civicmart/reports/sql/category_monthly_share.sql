-- uses: dashboard_view, categorized_complaint_types
WITH shares AS (
    SELECT CAST(date_trunc('month', full_date) AS DATE) AS month_start, borough, category,
        count(*) AS requests,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start, borough) AS share
    FROM dashboard_view JOIN categorized_complaint_types USING (complaint_type, descriptor)
    GROUP BY month_start, borough, category
)
SELECT *, share - (
    SELECT sum(if(p.category = s.category, p.share, 0)) FROM shares p
    WHERE p.borough = s.borough AND p.month_start = s.month_start - INTERVAL 1 MONTH
) AS share_change
FROM shares s
