-- uses: complaints_by_build
SELECT * EXCLUDE (build) FROM complaints_by_build WHERE build = 'all'
