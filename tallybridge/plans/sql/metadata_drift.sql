-- Where the server's elements differ from their last patch.
-- uses: element_patches, server_documents
WITH compared AS (
    SELECT element_id, name, short_name, category_combo, d.body AS document
    FROM element_patches LEFT JOIN server_documents d ON doc_id = element_id AND kind = 'dataElement'
    QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY sheet_row DESC, category_combo DESC) = 1
), fields AS (
    SELECT element_id, unnest(['name', 'shortName', 'categoryCombo']) AS field,
        unnest([name, short_name, category_combo]) AS sheet_value,
        unnest(json_extract_string(document, ['$.name', '$.shortName', '$.categoryCombo.id'])) AS server_value
    FROM compared WHERE document IS NOT NULL
)
SELECT * FROM fields WHERE sheet_value IS NOT NULL AND sheet_value IS DISTINCT FROM server_value
UNION ALL
SELECT element_id, 'document', NULL, NULL FROM compared WHERE document IS NULL
