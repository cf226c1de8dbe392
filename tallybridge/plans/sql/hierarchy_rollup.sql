-- Totals for every org unit and all below it.
-- uses: monthly_cells, org_hierarchy_closure
SELECT ancestor_id AS org_unit, data_element, period, ancestor_level AS level,
    sum(value)::DECIMAL(38, 0) AS total, count(*) AS n_values
FROM monthly_cells JOIN org_hierarchy_closure USING (org_unit)
GROUP BY ALL
