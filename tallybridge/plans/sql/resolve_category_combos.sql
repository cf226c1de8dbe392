-- Each sheet row with the category combos that its disaggregation names.
WITH names AS (
    SELECT combo_name AS text FROM category_combos UNION SELECT coalesce(disaggregation, 'default') FROM element_map
), keyed AS (
    SELECT text,
        regexp_split_to_array(text, '[\s\p{Z}]*(?:,|and)[\s\p{Z}]*')
            .list_sort().array_to_string(',').replace(' ', '_').lower() AS combo_key
    FROM names
)
SELECT sheet_row, category_combo, element_id, combo_key
FROM element_map
JOIN keyed ON text = coalesce(disaggregation, 'default')
LEFT JOIN (SELECT category_combo, combo_key FROM category_combos JOIN keyed ON text = combo_name) USING (combo_key)
