-- The name key of each district, area and ward.
SELECT org_unit, level, CASE WHEN level = 8 THEN ancestors[5].name || '.' || lookup ELSE lookup END AS lookup_key
FROM org_units
WHERE level IN (5, 7, 8)
