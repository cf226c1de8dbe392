-- The wards whose district is known.
SELECT org_unit, ancestors[5].name AS district, lookup, lower(trim(lookup, ' ')) AS folded
FROM org_units
WHERE level = 8 AND ancestors[5].name IS NOT NULL
