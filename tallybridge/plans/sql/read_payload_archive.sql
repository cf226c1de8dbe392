-- The values in all payloads.
-- uses: backfill_data_values
SELECT data_set, org_unit, period, data_element, category_option_combo, value
FROM backfill_data_values
WHERE category_option_combo IS NOT NULL
