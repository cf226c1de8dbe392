-- The value that landed last in each cell.
-- uses: landed_values
SELECT org_unit, period, data_element, category_option_combo, value, landed_at
FROM landed_values
WHERE category_option_combo IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY org_unit, period, data_element, category_option_combo ORDER BY landed_at DESC, value DESC
)
