-- Org units that contradict their parent links.
-- uses: org_hierarchy_closure
WITH walks AS (
    SELECT c.org_unit, coalesce(list(lookup ORDER BY distance DESC) FILTER (distance > 0), []) AS path,
        last(parent_id ORDER BY distance) AS beyond
    FROM org_hierarchy_closure c JOIN org_units a ON a.org_unit = ancestor_id
    GROUP BY c.org_unit
), compared AS (
    SELECT org_unit, level,
        CASE WHEN beyond IN (SELECT org_unit FROM org_units) THEN 'cycle'
             WHEN beyond IS NOT NULL THEN 'missing_parent'
             WHEN level != len(path) + 1 THEN 'wrong_level'
             WHEN [entry.name FOR entry IN ancestors] IS DISTINCT FROM path THEN 'wrong_ancestors' END AS problem,
        path
    FROM org_units JOIN walks USING (org_unit)
)
SELECT * FROM compared WHERE problem IS NOT NULL
