-- A monthly profile of every measure.
-- uses: view_figures, load_element_map
SELECT db_view, measure, period, map_key IN (SELECT map_key FROM load_element_map) AS mapped, count(*) AS n_rows,
    count(*) FILTER (text IS NULL) AS n_empty, count(value) AS n_numeric, count(*) FILTER (value = 0) AS n_zero,
    min(value) AS min_value, max(value) AS max_value
FROM view_figures
GROUP BY ALL
