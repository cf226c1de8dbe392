-- Each dataset's document with the sheet's elements as members.
-- uses: server_documents
WITH members AS (
    SELECT dataset_id AS data_set, list_sort(list_distinct(list(element_id))) AS member_ids
    FROM element_map GROUP BY ALL
), built AS (
    SELECT data_set, member_ids,
        map_concat(
            body::JSON::MAP(VARCHAR, JSON),
            MAP {'dataSetElements': to_json(
                [{dataElement: {id: member}, dataSet: {id: data_set}} FOR member IN member_ids]
            )}
        ) AS document
    FROM members JOIN server_documents ON doc_id = data_set AND kind = 'dataSet'
)
SELECT data_set, member_ids, list_sort(map_keys(document)) AS member_names, to_json(document)::VARCHAR AS body
FROM built
