-- Each receipt once, with its parsed reply and its position among the attempts at its payload.
WITH replies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS reply
    FROM upload_receipts
)
SELECT *,
    CASE WHEN json_type(reply, '$.status') = 'VARCHAR' THEN reply ->> '$.status' END AS status,
    status IS NOT DISTINCT FROM 'OK' AS ok,
    row_number() OVER (PARTITION BY data_set, org_unit, period ORDER BY sent_at, receipt_id) AS turn
FROM replies
