-- uses: placed_requests, dim_location
WITH lacking AS (
    SELECT * FROM placed_requests WHERE incident_zip IS NULL
), near AS (
    SELECT r.unique_key, l.incident_zip AS proposed_zip,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin(radians(l.latitude - r.latitude) / 2) ** 2
            + cos(radians(r.latitude)) * cos(radians(l.latitude))
                * sin(radians(l.longitude - r.longitude) / 2) ** 2
        ))))::BIGINT AS metres_away
    FROM lacking r JOIN dim_location l ON abs(l.latitude - r.latitude) < 0.01
    WHERE abs(l.latitude) <= 90 AND abs(l.longitude) <= 180
        AND (l.latitude <> 0 OR l.longitude <> 0)
        AND regexp_full_match(l.incident_zip, '[0-9]{5}') AND l.incident_zip <> '00000'
)
SELECT unique_key, proposed_zip, metres_away
FROM lacking LEFT JOIN (SELECT * FROM near WHERE metres_away <= 200) USING (unique_key)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY metres_away, proposed_zip) = 1
