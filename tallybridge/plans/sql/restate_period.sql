-- The server's values with April 2023 replaced by that of the views.
-- uses: stored_cells, monthly_data_values
SELECT * EXCLUDE (last_updated) FROM stored_cells WHERE value IS NOT NULL AND period != '202304'
UNION
SELECT org_unit, period, data_element, category_option_combo, value FROM monthly_data_values
