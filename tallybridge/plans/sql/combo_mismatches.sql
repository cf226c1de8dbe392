-- Values under a combo outside their element's disaggregation.
-- uses: backfill_data_values, resolve_category_combos
SELECT db_column, category_option_combo, period, data_element,
    count(*) AS n_values, count(DISTINCT org_unit) AS n_org_units
FROM backfill_data_values
JOIN option_combos USING (category_option_combo)
JOIN (SELECT map_key AS db_column, sheet_row FROM published_columns) USING (db_column)
ANTI JOIN resolve_category_combos USING (sheet_row, category_combo)
GROUP BY ALL
