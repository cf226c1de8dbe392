-- Payloads of the cells that an upload would insert or update.
-- uses: upsert_server_values, load_element_map
SELECT data_set, org_unit, period, count(*) AS n_values,
    to_json({
        orgUnit: org_unit, period: period, dataSet: data_set, completeData: true, overwrite: true,
        dataValues: list_sort(list(
            {dataElement: data_element, categoryOptionCombo: category_option_combo, value: value}
        ))
    })::VARCHAR AS body
FROM upsert_server_values JOIN (SELECT DISTINCT data_element, data_set FROM load_element_map) USING (data_element)
WHERE action IN ('inserted', 'updated')
GROUP BY data_set, org_unit, period
