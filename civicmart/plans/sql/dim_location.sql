-- uses: locations_by_build
SELECT * EXCLUDE (build) FROM locations_by_build WHERE build = 'all'
