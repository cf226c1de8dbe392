-- Payloads with values that first landed after the last accepted upload.
-- uses: landed_values, attempts
WITH first_landings AS (
    SELECT data_set, org_unit, period, min(landed_at) AS landed_at
    FROM landed_values WHERE category_option_combo IS NOT NULL
    GROUP BY data_set, org_unit, period, category_option_combo, db_column, value
), accepted AS (
    SELECT data_set, org_unit, period, max(sent_at) AS accepted_at FROM attempts WHERE ok GROUP BY ALL
)
SELECT data_set, org_unit, period, accepted_at, count(*) AS n_new_values, max(landed_at) AS changed_at
FROM first_landings JOIN accepted USING (data_set, org_unit, period)
WHERE landed_at > accepted_at
GROUP BY ALL
