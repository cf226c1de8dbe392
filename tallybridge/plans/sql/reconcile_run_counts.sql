-- What became of every mapped figure.
-- uses: view_figures, load_element_map, org_lookup_keys, label_combos
SELECT map_key AS db_column, period,
    CASE WHEN contains(map_key, 'drop') THEN 'dropped'
         WHEN period IS NULL THEN 'bad_period'
         WHEN (place IN (SELECT lookup_key FROM org_lookup_keys)) IS NOT TRUE THEN 'unknown_org'
         WHEN text IS NULL THEN 'empty'
         WHEN value IS NULL THEN 'bad_value'
         WHEN coalesce(label, 'default') NOT IN (SELECT label FROM label_combos) THEN 'unknown_combo'
         ELSE 'usable' END AS outcome,
    count(*) AS n_figures
FROM view_figures SEMI JOIN load_element_map USING (map_key)
GROUP BY ALL
