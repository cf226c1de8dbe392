-- Each dataset's outcome for April 2023.
-- uses: deliver_payloads, dataset_names
SELECT data_set, period, coalesce(given_name, data_set) AS dataset_name, sum(n_values)::BIGINT AS n_values,
    count(*) FILTER (status = 'OK') AS success, count(*) FILTER (status IS DISTINCT FROM 'OK') AS error
FROM deliver_payloads LEFT JOIN dataset_names USING (data_set)
GROUP BY ALL
