-- The server's values of mapped elements that the views do not supply.
-- uses: stored_cells, backfill_data_values
SELECT *
FROM stored_cells ANTI JOIN backfill_data_values USING (org_unit, period, data_element, category_option_combo)
WHERE value IS NOT NULL
  AND data_element IN (SELECT data_element FROM load_element_map)
  AND period IN (SELECT period FROM backfill_data_values)
