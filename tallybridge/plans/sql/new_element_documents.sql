-- The creation document of each new element.
WITH paired AS (
    SELECT sheet_row, record_no, element_id, coalesce(name, '') AS name, coalesce(short_name, '') AS short_name,
        CASE WHEN json_valid(body) THEN try_cast(body::JSON AS MAP(VARCHAR, JSON)) END AS defaults
    FROM element_map, element_template
    WHERE is_new = 'new' AND element_id IS NOT NULL
), built AS (
    SELECT * EXCLUDE (defaults),
        map_concat(
            map_from_entries([
                {key: member.key, value: coalesce(nullif(member.value::VARCHAR, 'null'), '""')::JSON}
                FOR member IN map_entries(defaults)
                IF member.key NOT IN ('db_view', 'db_column', 'dataset_id', 'dataset_name', 'is_new', 'disaggregation')
            ]),
            MAP {'name': to_json(name), 'shortName': to_json(short_name),
                 'description': to_json(''), 'id': to_json(element_id)}
        ) AS document
    FROM paired WHERE defaults IS NOT NULL
)
SELECT * EXCLUDE (document), list_sort(map_keys(document)) AS member_names, to_json(document)::VARCHAR AS body
FROM built
