-- The last name that a mapped sheet row gives each dataset.
SELECT dataset_id AS data_set, arg_max(dataset_name, sheet_row) AS given_name
FROM element_map
WHERE db_column IS NOT NULL AND element_id IS NOT NULL AND dataset_name IS NOT NULL
GROUP BY ALL
