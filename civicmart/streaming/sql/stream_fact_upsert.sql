-- uses: fct_service_requests, stg_requests
SELECT DISTINCT f.*, s._loaded_at FROM fct_service_requests f JOIN stg_requests s USING (unique_key)
