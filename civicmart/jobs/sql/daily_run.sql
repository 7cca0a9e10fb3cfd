-- uses: requests_after_daily_run, history_after_daily_run
SELECT unique_key, status, _loaded_at, raw_rows, fact_rows, resolution_time_hours,
    count(valid_from) AS versions, max(valid_from) FILTER (valid_to IS NULL) AS status_since
FROM requests_after_daily_run LEFT JOIN history_after_daily_run USING (unique_key)
GROUP BY ALL
