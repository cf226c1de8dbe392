-- Batches of ten org units per dataset and period.
-- uses: build_payloads
SELECT data_set, period, org_unit,
    (row_number() OVER (PARTITION BY data_set, period ORDER BY org_unit) - 1) // 10 AS batch_no
FROM build_payloads
