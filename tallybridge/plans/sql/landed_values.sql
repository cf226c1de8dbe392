-- Every data value, once per view row that gives it.
-- uses: view_figures, published_columns, org_lookup_keys, label_combos
SELECT org_unit, category_option_combo, period, map_key AS db_column, value, data_set, data_element, landed_at
FROM view_figures f
JOIN published_columns USING (map_key)
JOIN org_lookup_keys ON lookup_key = place
LEFT JOIN label_combos c ON c.label = coalesce(f.label, 'default')
WHERE period IS NOT NULL AND value IS NOT NULL
