-- Every published figure that gives a value.
-- uses: view_figures, published_columns
SELECT map_key AS db_column, place, period, label, value
FROM view_figures JOIN published_columns USING (map_key)
WHERE value IS NOT NULL
