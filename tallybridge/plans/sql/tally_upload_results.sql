-- Accepted and failed requests per period and dataset.
-- uses: attempts, dataset_names
SELECT period, data_set, coalesce(given_name, data_set) AS dataset_name,
    count(*) FILTER (ok) AS success, count(*) FILTER (NOT ok) AS error
FROM attempts LEFT JOIN dataset_names USING (data_set)
GROUP BY ALL
