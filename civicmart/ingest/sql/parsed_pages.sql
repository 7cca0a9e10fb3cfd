-- Each page once. Its items are null unless it was answered with an array of objects.
WITH arrays AS (
    SELECT *,
        CASE WHEN http_status = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
        END AS elements
    FROM (SELECT DISTINCT * FROM api_pages)
)
SELECT * EXCLUDE (body, elements),
    CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
        THEN elements END AS items,
    coalesce(len([e FOR e IN items IF (e ->> 'unique_key') IS NULL]) = 0, false) AS accepted
FROM arrays
