-- uses: facts_by_build
SELECT * EXCLUDE (build) FROM facts_by_build WHERE build = 'all'
