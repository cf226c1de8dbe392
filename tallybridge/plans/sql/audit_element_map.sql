-- The problems of each sheet row.
-- uses: resolve_category_combos, load_element_map
WITH view_columns AS (
    SELECT table_name AS db_view, list(column_name) FILTER (column_name NOT IN (
        'district', 'shehia', 'supervisory_area_uuid', 'reported_month', 'issued_month',
        'disaggregation_value', 'landed_at'
    )) AS measures
    FROM information_schema.columns
    WHERE table_name IN ('ward_visits', 'ward_antenatal', 'area_supervision', 'district_referrals')
    GROUP BY ALL
), compared AS (
    SELECT s.sheet_row,
        unnest([
            CASE WHEN element_id IS NULL THEN 'no_element' END,
            CASE WHEN dataset_id IS NULL THEN 'no_dataset' END,
            CASE WHEN n_combos = 0 THEN 'unknown_disaggregation' WHEN n_combos > 1 THEN 'ambiguous_disaggregation' END,
            CASE WHEN s.db_column IS NOT NULL AND measures IS NULL THEN 'unknown_view' END,
            CASE WHEN NOT list_contains(measures, s.db_column) THEN 'unknown_column' END,
            CASE WHEN contains(coalesce(s.db_view, '') || ' ' || s.db_column, 'drop') THEN 'dropped' END,
            CASE WHEN map_key IS NOT NULL
                  AND (data_element IS DISTINCT FROM element_id OR data_set IS DISTINCT FROM dataset_id)
                 THEN 'overruled' END
        ]) AS problem,
        element_id
    FROM element_map s
    JOIN (SELECT sheet_row, count(category_combo) AS n_combos FROM resolve_category_combos GROUP BY ALL)
        USING (sheet_row)
    LEFT JOIN view_columns USING (db_view)
    LEFT JOIN load_element_map ON map_key = s.db_view || '__' || s.db_column
    WHERE coalesce(
        s.db_view, s.db_column, element_id, dataset_id, dataset_name, name, short_name, is_new, disaggregation
    ) IS NOT NULL
)
SELECT * FROM compared WHERE problem IS NOT NULL
