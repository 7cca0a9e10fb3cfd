SELECT unnest(
    ['dim_agency', 'dim_complaint_type', 'dim_location', 'dim_date', 'fct_service_requests']
) AS model
