-- Every label with each option combo that it matches.
-- uses: keyed_combos
SELECT label, category_option_combo FROM label_keys JOIN keyed_combos USING (combo_key)
