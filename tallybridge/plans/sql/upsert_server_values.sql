-- The server's cells after an overwriting upload.
-- uses: stored_cells, latest_values
SELECT org_unit, period, data_element, category_option_combo, coalesce(incoming.value, held.value) AS value,
    CASE WHEN incoming.value IS NULL THEN 'kept' WHEN last_updated IS NULL THEN 'inserted'
         WHEN incoming.value = held.value THEN 'unchanged' ELSE 'updated' END AS action
FROM stored_cells held FULL JOIN latest_values incoming USING (org_unit, period, data_element, category_option_combo)
