-- uses: daily_volume, top_complaint_types, resolution_by_borough, open_vs_resolved, scorecards
SELECT 'daily_volume' AS panel, full_date::VARCHAR AS label, requests::DOUBLE AS figure
FROM daily_volume
UNION ALL SELECT 'top_complaint_types', complaint_type, requests FROM top_complaint_types
UNION ALL SELECT 'resolution_by_borough', borough, avg_resolution_hours FROM resolution_by_borough
UNION ALL SELECT 'open_vs_resolved', if(is_resolved, 'resolved', 'open'), requests
FROM open_vs_resolved
UNION ALL SELECT 'scorecards', 'total_requests', total_requests FROM scorecards
UNION ALL SELECT 'scorecards', 'avg_resolution_hours', avg_resolution_hours FROM scorecards
UNION ALL SELECT 'scorecards', 'agencies', agencies FROM scorecards
