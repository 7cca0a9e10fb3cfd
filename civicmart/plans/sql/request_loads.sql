-- The one raw row that counts for each request and load time.
-- uses: typed_raw_rows
SELECT * FROM typed_raw_rows
QUALIFY place = min(place) OVER (PARTITION BY unique_key, _loaded_at)
