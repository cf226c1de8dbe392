-- The matching key of every label that is written somewhere.
-- uses: label_keys
SELECT * FROM label_keys WHERE label IN (SELECT label FROM view_rows UNION SELECT combo FROM option_combos)
