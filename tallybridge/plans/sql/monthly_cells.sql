-- The server's cells that hold a value for a month.
-- uses: stored_cells
SELECT * FROM stored_cells WHERE value IS NOT NULL AND regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
