-- The option combos with their keys.
-- uses: label_keys
SELECT option_combos.*, combo_key FROM option_combos JOIN label_keys ON label = combo
