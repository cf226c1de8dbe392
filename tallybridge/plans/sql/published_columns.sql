-- The mapped columns that are not helpers.
-- uses: load_element_map
SELECT map_key, sheet_row, data_element, data_set FROM load_element_map WHERE NOT contains(map_key, 'drop')
