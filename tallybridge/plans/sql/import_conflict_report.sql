-- The conflicts that the server listed in its replies.
-- uses: attempts
SELECT data_set, period, item ->> '$.object' AS data_element, item ->> '$.errorCode' AS error_code,
    count(*) AS n_conflicts, count(DISTINCT receipt_id) AS n_requests, count(DISTINCT org_unit) AS n_org_units
FROM (SELECT *, unnest(json_extract(reply, '$.response.conflicts[*]')) AS item FROM attempts)
WHERE json_type(item) = 'OBJECT'
GROUP BY ALL
