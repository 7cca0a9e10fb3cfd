-- uses: shown_requests
WITH placed AS (
    SELECT unique_key, complaint_type, epoch_us(created_at) AS micros, latitude, longitude
    FROM shown_requests
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
)
SELECT r.unique_key, m.unique_key AS match_key, (r.micros - m.micros) // 1000000 AS seconds_apart,
    2 * 6371000 * asin(sqrt(least(1,
        sin(radians(m.latitude - r.latitude) / 2) ** 2
        + cos(radians(r.latitude)) * cos(radians(m.latitude))
            * sin(radians(m.longitude - r.longitude) / 2) ** 2
    ))) AS metres_apart
FROM placed r JOIN placed m USING (complaint_type)
WHERE r.micros - m.micros BETWEEN 0 AND 6 * 3600000000
    AND (m.micros < r.micros OR m.unique_key < r.unique_key) AND metres_apart <= 100
QUALIFY row_number() OVER (PARTITION BY r.unique_key ORDER BY m.micros DESC, m.unique_key DESC) = 1
