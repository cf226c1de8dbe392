-- Every exported item with the wave in which it can be loaded, if any.
-- uses: stored_cells
WITH RECURSIVE unit_waves AS (
    SELECT org_unit, 1 AS wave FROM org_units WHERE parent_id IS NULL
    UNION ALL
    SELECT u.org_unit, wave + 1 FROM org_units u JOIN unit_waves p ON p.org_unit = u.parent_id
), combo_waves AS (
    SELECT category_option_combo, 2 AS wave FROM option_combos SEMI JOIN category_combos USING (category_combo)
), objects AS (
    SELECT doc_id, kind, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS body FROM metadata_docs
), element_waves AS (
    SELECT doc_id AS data_element,
        CASE WHEN body IS NULL THEN NULL WHEN (body ->> '$.categoryCombo.id') IS NULL THEN 1
             WHEN (body ->> '$.categoryCombo.id') IN (SELECT category_combo FROM category_combos) THEN 2 END AS wave
    FROM objects WHERE kind = 'dataElement'
), needs AS (
    SELECT doc_id, unnest(body ->> '$.dataSetElements[*].dataElement.id') AS data_element FROM objects
), documents AS (
    SELECT 'categoryCombo' AS kind, category_combo AS item_id, 1 AS wave FROM category_combos
    UNION ALL
    SELECT 'optionCombo', category_option_combo, wave FROM option_combos NATURAL LEFT JOIN combo_waves
    UNION ALL
    SELECT 'orgUnit', org_unit, wave FROM org_units NATURAL LEFT JOIN unit_waves
    UNION ALL
    SELECT 'dataElement', * FROM element_waves
    UNION ALL
    SELECT kind, doc_id,
        CASE WHEN body IS NOT NULL AND count(wave) = count(data_element) THEN coalesce(max(wave), 0) + 1 END
    FROM objects LEFT JOIN needs USING (doc_id) LEFT JOIN element_waves USING (data_element)
    WHERE kind = 'dataSet'
    GROUP BY kind, doc_id, body
)
SELECT 'value' AS kind, org_unit AS item_id, period, data_element, category_option_combo, value,
    CASE WHEN u.wave + e.wave + c.wave IS NOT NULL THEN greatest(u.wave, e.wave, c.wave) + 1 END AS wave
FROM stored_cells
LEFT JOIN unit_waves u USING (org_unit)
LEFT JOIN element_waves e USING (data_element)
LEFT JOIN combo_waves c USING (category_option_combo)
WHERE value IS NOT NULL
UNION ALL BY NAME
SELECT * FROM documents
