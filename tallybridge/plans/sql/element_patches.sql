-- The update of every element in the sheet.
-- uses: resolve_category_combos
SELECT sheet_row, category_combo, element_id, name, short_name, dataset_id AS data_set,
    '/api/dataElements/' || element_id AS path,
    json_merge_patch('{}', to_json({
        id: element_id, name: name, shortName: short_name, dataSet: dataset_id, categoryCombo: category_combo
    }))::VARCHAR AS body
FROM element_map JOIN resolve_category_combos USING (sheet_row, element_id)
