-- The stored values after each cluster of duplicate wards is merged into its least unit: one winner per cell.
-- uses: duplicate_ward_clusters
SELECT
    coalesce(cluster_id, stored.org_unit) AS org_unit, period, data_element, category_option_combo, value,
    last_updated, stored.org_unit AS from_org_unit, count(*) OVER cell AS n_sources
FROM (SELECT DISTINCT * FROM server_values) stored
LEFT JOIN duplicate_ward_clusters USING (org_unit)
WINDOW cell AS (PARTITION BY coalesce(cluster_id, stored.org_unit), period, data_element, category_option_combo)
QUALIFY row_number() OVER (cell ORDER BY value IS NULL, last_updated DESC, stored.org_unit) = 1
