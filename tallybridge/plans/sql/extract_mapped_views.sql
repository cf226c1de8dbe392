-- What is staged for April 2023.
-- uses: load_element_map, view_rows
WITH headers AS (
    SELECT table_name AS db_view,
        list(column_name ORDER BY ordinal_position)
            || CASE WHEN contains(table_name, 'referral') THEN ['reported_month'] ELSE [] END AS column_names
    FROM information_schema.columns
    WHERE table_name IN ('ward_visits', 'ward_antenatal', 'area_supervision', 'district_referrals')
    GROUP BY table_name
), counts AS (
    SELECT db_view, count(*) AS n FROM view_rows WHERE period = '202304' GROUP BY ALL
)
SELECT db_view, column_names IS NOT NULL AS found, CASE WHEN found THEN coalesce(n, 0) END AS n_rows, column_names
FROM (SELECT DISTINCT db_view FROM load_element_map)
LEFT JOIN headers USING (db_view)
LEFT JOIN counts USING (db_view)
