-- Values with a modified z-score above 3.5.
-- uses: monthly_cells
WITH centred AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY org_unit, data_element, category_option_combo) AS median
    FROM monthly_cells
), spread AS (
    SELECT *, median(abs(value - median)) OVER (PARTITION BY org_unit, data_element, category_option_combo) AS mad
    FROM centred
)
SELECT * EXCLUDE (last_updated), 0.6745 * (value - median) / mad AS score
FROM spread
WHERE mad > 0 AND abs(score) > 3.5
