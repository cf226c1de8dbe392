-- The distinct data values of all months.
-- uses: landed_values
SELECT DISTINCT * EXCLUDE (landed_at) FROM landed_values
