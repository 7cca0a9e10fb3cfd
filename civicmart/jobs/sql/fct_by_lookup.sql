-- uses: fct_all_requests, dim_agency
SELECT f.* EXCLUDE (request_count)
FROM fct_all_requests f JOIN dim_agency a ON a.agency_key = f.agency_key
