-- The failures since each payload's last success.
-- uses: attempts
SELECT data_set, org_unit, period,
    count(*) AS n_failures, min(sent_at) AS failing_since, arg_max(receipt_id, turn) AS last_receipt_id
FROM (
    SELECT * FROM attempts
    QUALIFY turn > coalesce(max(turn) FILTER (ok) OVER (PARTITION BY data_set, org_unit, period), 0)
)
GROUP BY ALL
