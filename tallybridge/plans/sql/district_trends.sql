-- District totals beside earlier ones.
-- uses: monthly_cells
WITH totals AS (
    SELECT CASE WHEN level = 5 THEN lookup WHEN level > 5 THEN ancestors[5].name END AS district, data_element, period,
        period[1:4]::INT * 12 + period[5:6]::INT AS month, sum(value)::DECIMAL(38, 0) AS total
    FROM monthly_cells JOIN org_units USING (org_unit)
    GROUP BY ALL
)
SELECT district, data_element, t.period, t.total,
    max(earlier.total) FILTER (earlier.month = t.month - 1) AS previous_month,
    max(earlier.total) FILTER (earlier.month = t.month - 12) AS previous_year,
    avg(earlier.total) FILTER (earlier.month BETWEEN t.month - 2 AND t.month) AS mean_3m
FROM totals t JOIN totals earlier USING (district, data_element)
GROUP BY ALL
