-- The cells with several values.
-- uses: backfill_data_values
SELECT org_unit, period, data_element, category_option_combo,
    count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM backfill_data_values
WHERE category_option_combo IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
