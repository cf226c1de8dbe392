-- The versions of each cell.
-- uses: landed_values
WITH instants AS (
    SELECT org_unit, period, data_element, category_option_combo, landed_at, max(value) AS value
    FROM landed_values WHERE category_option_combo IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM instants
    WINDOW cell AS (PARTITION BY org_unit, period, data_element, category_option_combo ORDER BY landed_at)
    QUALIFY value IS DISTINCT FROM lag(value) OVER cell
)
SELECT org_unit, period, data_element, category_option_combo, (row_number() OVER cell)::INT AS version, value,
    landed_at AS valid_from, lead(landed_at) OVER cell AS valid_to
FROM starts
WINDOW cell AS (PARTITION BY org_unit, period, data_element, category_option_combo ORDER BY landed_at)
