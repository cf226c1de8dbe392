-- The places that match no org unit.
-- uses: view_rows, org_lookup_keys
SELECT db_view, place, count(*) AS n_rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM view_rows ANTI JOIN org_lookup_keys ON lookup_key = place
GROUP BY ALL
