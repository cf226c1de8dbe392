-- The payloads whose last attempt, if any, failed.
-- uses: build_payloads, delivery_attempt_history
SELECT data_set, org_unit, period, CASE WHEN delivered IS NULL THEN 'never_sent' ELSE 'failed' END AS reason,
    coalesce(n_attempts, 0) AS earlier_attempts, n_values
FROM build_payloads LEFT JOIN delivery_attempt_history USING (data_set, org_unit, period)
WHERE delivered IS NOT TRUE
