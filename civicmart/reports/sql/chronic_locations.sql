-- uses: dashboard_view
WITH visits AS (
    SELECT borough, incident_zip, incident_address, full_date, complaint_type,
        count(*) OVER (PARTITION BY borough, incident_zip, incident_address, complaint_type)
            AS of_type,
        full_date - (dense_rank() OVER (
            PARTITION BY borough, incident_zip, incident_address ORDER BY full_date
        ))::INTEGER AS streak
    FROM dashboard_view
), streaks AS (
    SELECT *, count(DISTINCT full_date)
        OVER (PARTITION BY borough, incident_zip, incident_address, streak) AS streak_days
    FROM visits
)
SELECT borough, incident_zip, incident_address,
    row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, incident_zip, incident_address)
        AS place,
    count(*) AS requests, count(DISTINCT full_date) AS active_days,
    count(DISTINCT complaint_type) AS complaint_types, max(streak_days) AS longest_streak,
    first(complaint_type ORDER BY of_type DESC, complaint_type) AS top_complaint_type
FROM streaks
GROUP BY borough, incident_zip, incident_address
QUALIFY place <= 20
