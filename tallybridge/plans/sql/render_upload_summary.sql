-- Each month's chat message.
-- uses: tally_upload_results
SELECT period,
    array_to_string(
        ['*Uploaded results for `' || period[1:4] || '-' || period[5:6] || '-01`*', '', '']
            || flatten(list(
                [dataset_name, bullet || 'Success: ' || success, bullet || 'Error: ' || error, ''] ORDER BY data_set
            )),
        chr(10)
    ) AS message
FROM (SELECT *, chr(9) || '•' || chr(9) AS bullet FROM tally_upload_results)
WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
GROUP BY period
