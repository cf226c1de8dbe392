-- The share of screenings that were positive, per district and month.
-- uses: monthly_cells, wards, load_element_map
WITH sums AS (
    SELECT district, period,
        coalesce(sum(value) FILTER (db_column = 'n_positive'), 0)::DECIMAL(38, 0) AS numerator,
        coalesce(sum(value) FILTER (db_column = 'n_screened'), 0)::DECIMAL(38, 0) AS denominator,
        CASE WHEN denominator > 0 THEN numerator::DOUBLE / denominator::DOUBLE END AS rate
    FROM monthly_cells JOIN wards USING (org_unit) JOIN load_element_map USING (data_element)
    WHERE map_key IN ('ward_visits__n_positive', 'ward_visits__n_screened')
    GROUP BY district, period
)
SELECT *,
    CASE WHEN rate IS NOT NULL
         THEN rank() OVER (PARTITION BY period ORDER BY rate DESC NULLS LAST) END::INT AS rate_rank
FROM sums
