-- One target per view column.
SELECT
    db_view || '__' || db_column AS map_key, sheet_row, db_view, db_column,
    element_id AS data_element, dataset_id AS data_set,
    count(DISTINCT (element_id, dataset_id)) OVER (PARTITION BY map_key) AS n_targets
FROM element_map
WHERE db_view IS NOT NULL AND db_column IS NOT NULL AND element_id IS NOT NULL AND dataset_id IS NOT NULL
QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY map_key)
