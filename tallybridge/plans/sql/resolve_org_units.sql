-- Each view's places with their org units.
-- uses: view_rows, org_lookup_keys
SELECT db_view, place, org_unit, count(*) AS n_rows
FROM view_rows LEFT JOIN org_lookup_keys ON lookup_key = place
GROUP BY ALL
