-- Every failed check of every view row.
-- uses: view_figures, published_columns, org_lookup_keys, label_combos
SELECT db_view, place, month_text, label, landed_at, reason, db_column, bad_text
FROM (
    SELECT *, 'bad_period' AS reason FROM view_rows WHERE period IS NULL
    UNION ALL BY NAME
    SELECT *, 'unknown_org' AS reason FROM view_rows ANTI JOIN org_lookup_keys ON lookup_key = place
    UNION ALL BY NAME
    SELECT *, 'unknown_combo' AS reason
    FROM view_rows r ANTI JOIN label_combos c ON c.label = coalesce(r.label, 'default')
    UNION ALL BY NAME
    SELECT *, 'bad_value' AS reason, map_key AS db_column,
        CASE WHEN measure IN ('kits_issued', 'remark') THEN text END AS bad_text
    FROM view_figures SEMI JOIN published_columns USING (map_key)
    WHERE text IS NOT NULL AND value IS NULL
)
