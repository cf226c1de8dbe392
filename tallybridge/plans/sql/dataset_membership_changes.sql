-- Members added to, removed from and kept in each dataset.
-- uses: replace_dataset_members, stored_cells
WITH lists AS (
    SELECT data_set, member_ids, json_extract_string(d.body, '$.dataSetElements[*].dataElement.id') AS old_ids
    FROM replace_dataset_members JOIN server_documents d ON doc_id = data_set
)
SELECT data_set, member AS data_element,
    CASE WHEN NOT list_contains(old_ids, member) THEN 'added'
         WHEN list_contains(member_ids, member) THEN 'kept' ELSE 'removed' END AS change,
    (SELECT count(value) FROM stored_cells WHERE data_element = member) AS n_stored
FROM (SELECT *, unnest(list_distinct(member_ids || old_ids)) AS member FROM lists)
