-- The server's documents that are JSON objects.
SELECT * FROM (
    SELECT doc_id, kind, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM metadata_docs
)
WHERE body IS NOT NULL
