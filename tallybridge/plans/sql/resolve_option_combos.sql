-- Each view's labels with their option combos.
-- uses: label_combos
SELECT db_view, label, category_option_combo, combo_key, count(*) AS n_rows
FROM (SELECT db_view, coalesce(label, 'default') AS label FROM view_rows)
JOIN label_keys USING (label)
LEFT JOIN label_combos USING (label)
GROUP BY ALL
