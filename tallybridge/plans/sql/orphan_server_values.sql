-- The ids in the server's cells that lead nowhere.
-- uses: stored_cells
SELECT problem, missing_id, count(*) AS n_cells, max(last_updated) AS last_updated
FROM (
    SELECT 'unknown_org' AS problem, org_unit AS missing_id, last_updated
    FROM stored_cells ANTI JOIN org_units USING (org_unit)
    UNION ALL
    SELECT 'unknown_combo', category_option_combo, last_updated
    FROM stored_cells ANTI JOIN option_combos USING (category_option_combo)
    UNION ALL
    SELECT 'unknown_element', data_element, last_updated
    FROM stored_cells ANTI JOIN element_map ON element_id = data_element
)
GROUP BY ALL
