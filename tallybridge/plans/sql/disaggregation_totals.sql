-- Monthly totals by single category values.
-- uses: monthly_cells, keyed_combos
WITH options AS (
    SELECT DISTINCT category_option_combo, unnest(string_split(combo_key, ',')) AS category_option FROM keyed_combos
)
SELECT data_element, period, category_option, sum(value)::DECIMAL(38, 0) AS total,
    sum(value)::DOUBLE / nullif(any_value(whole), 0)::DOUBLE AS share
FROM (SELECT *, sum(value) OVER (PARTITION BY data_element, period) AS whole FROM monthly_cells)
JOIN options USING (category_option_combo)
WHERE category_option != ''
GROUP BY ALL
