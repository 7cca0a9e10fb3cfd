-- uses: landed_pages_load
SELECT * FROM landed_pages_load
