-- The requests that delete the stale cells.
-- uses: stale_server_values, load_element_map
SELECT data_set, org_unit, period, '/api/dataValueSets?dataSet=' || data_set || '&importStrategy=DELETE' AS path,
    count(*) AS n_values,
    to_json({
        orgUnit: org_unit, period: period, dataSet: data_set,
        dataValues: list_sort(list(
            {dataElement: data_element, categoryOptionCombo: category_option_combo, value: value}
        ))
    })::VARCHAR AS body
FROM stale_server_values JOIN (SELECT DISTINCT data_element, data_set FROM load_element_map) USING (data_element)
GROUP BY data_set, org_unit, period
