-- Everything that a metadata run sends.
-- uses: new_element_documents, element_patches, replace_dataset_members
SELECT 1 AS phase, 'POST' AS method, '/api/metadata' AS path, element_id AS target_id, body FROM new_element_documents
UNION ALL
SELECT 2, 'PATCH', path, element_id, body FROM element_patches
UNION ALL
SELECT 3, 'POST', '/api/metadata', data_set, body FROM replace_dataset_members
