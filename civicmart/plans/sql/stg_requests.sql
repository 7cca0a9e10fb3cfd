-- uses: staged_loads
SELECT * FROM staged_loads
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY unique_key)
