-- uses: agencies_by_build
SELECT * EXCLUDE (build) FROM agencies_by_build WHERE build = 'all'
