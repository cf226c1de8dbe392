-- The keys that several ids share.
-- uses: org_lookup_keys, keyed_combos
SELECT 'org_unit' AS dimension, lookup_key, list_sort(list(org_unit)) AS ids,
    (SELECT count(*) FROM view_rows WHERE place = lookup_key) AS n_rows
FROM org_lookup_keys WHERE lookup_key IS NOT NULL GROUP BY lookup_key HAVING count(*) > 1
UNION ALL
SELECT 'option_combo', combo_key, list_sort(list(category_option_combo)),
    (SELECT count(*) FROM view_rows r JOIN label_keys k ON k.label = coalesce(r.label, 'default')
     WHERE k.combo_key = c.combo_key)
FROM keyed_combos c GROUP BY combo_key HAVING count(*) > 1
