-- April 2023's payloads with the last reply recorded for each.
-- uses: build_payloads, attempts
SELECT data_set, org_unit, period, '/api/dataValueSets?dataSet=' || data_set AS path, n_values, http_status, status
FROM build_payloads LEFT JOIN attempts USING (data_set, org_unit, period)
WHERE period = '202304'
QUALIFY row_number() OVER (PARTITION BY data_set, org_unit ORDER BY receipt_id DESC) = 1
