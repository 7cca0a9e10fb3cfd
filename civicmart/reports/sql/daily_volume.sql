-- uses: dashboard_view
SELECT full_date, day_of_week, is_weekend, count(*) AS requests FROM dashboard_view GROUP BY ALL
