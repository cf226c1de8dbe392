-- Every org unit with each unit at or above it.
WITH RECURSIVE walk AS (
    SELECT org_unit, org_unit AS ancestor_id, level, parent_id, [org_unit] AS passed FROM org_units
    UNION ALL
    SELECT w.org_unit, p.org_unit, p.level, p.parent_id, list_append(passed, p.org_unit)
    FROM walk w JOIN org_units p ON p.org_unit = w.parent_id
    WHERE NOT list_contains(passed, p.org_unit)
)
SELECT org_unit, ancestor_id, (len(passed) - 1)::INT AS distance, level AS ancestor_level FROM walk
