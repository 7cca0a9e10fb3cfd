-- uses: parsed_pages
SELECT
    unnest(json_transform(item, '{
        "unique_key": "VARCHAR", "created_date": "VARCHAR", "closed_date": "VARCHAR",
        "agency": "VARCHAR", "agency_name": "VARCHAR", "complaint_type": "VARCHAR",
        "descriptor": "VARCHAR", "address_type": "VARCHAR", "intersection_street_1": "VARCHAR",
        "intersection_street_2": "VARCHAR", "location_type": "VARCHAR", "incident_zip": "VARCHAR",
        "incident_address": "VARCHAR", "landmark": "VARCHAR", "city": "VARCHAR",
        "status": "VARCHAR", "due_date": "VARCHAR", "resolution_description": "VARCHAR",
        "resolution_action_updated_date": "VARCHAR", "community_board": "VARCHAR",
        "council_district": "VARCHAR", "borough": "VARCHAR", "latitude": "VARCHAR",
        "longitude": "VARCHAR"
    }')),
    fetched_at AS _loaded_at
FROM (SELECT unnest(items) AS item, fetched_at FROM parsed_pages WHERE accepted)
