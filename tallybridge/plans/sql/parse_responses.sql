-- The outcome and import counts of each receipt.
-- uses: attempts
SELECT receipt_id, http_status, reply IS NOT NULL AS readable, status, ok,
    CASE WHEN json_type(counts, 'imported') LIKE '%BIGINT'
         THEN try_cast(counts ->> 'imported' AS BIGINT) END AS imported,
    CASE WHEN json_type(counts, 'updated') LIKE '%BIGINT'
         THEN try_cast(counts ->> 'updated' AS BIGINT) END AS updated,
    CASE WHEN json_type(counts, 'ignored') LIKE '%BIGINT'
         THEN try_cast(counts ->> 'ignored' AS BIGINT) END AS ignored
FROM (SELECT *, json_extract(reply, '$.response.importCount') AS counts FROM attempts)
