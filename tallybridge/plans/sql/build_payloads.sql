-- One JSON payload per dataset, org unit and period.
-- uses: backfill_data_values
SELECT data_set, org_unit, period, count(*) AS n_values,
    to_json({
        orgUnit: org_unit, period: period, dataSet: data_set, completeData: true, overwrite: true,
        dataValues: list_sort(list(
            {dataElement: data_element, categoryOptionCombo: category_option_combo, value: value}
        ))
    })::VARCHAR AS body
FROM backfill_data_values
WHERE category_option_combo IS NOT NULL
GROUP BY data_set, org_unit, period
