-- The wards of a district whose names are chained together by single edits, with the least id of each cluster.
-- uses: wards
WITH RECURSIVE gapped AS (
    SELECT org_unit, district, left(folded, n_before) AS head, substring(folded, n_before + 2) AS tail
    FROM (SELECT *, unnest(range(length(folded))) AS n_before FROM wards)
),
links AS (
    SELECT a.org_unit AS a, b.org_unit AS b FROM wards a JOIN wards b USING (district, folded)
    UNION
    SELECT a.org_unit, b.org_unit FROM gapped a JOIN gapped b USING (district, head, tail)
    UNION
    SELECT unnest([a.org_unit, b.org_unit]), unnest([b.org_unit, a.org_unit])
    FROM wards a JOIN gapped b ON a.district = b.district AND folded = head || tail
),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT org_unit, district, min(b) AS cluster_id, count(*) AS cluster_size
FROM wards JOIN reached ON a = org_unit
GROUP BY ALL
HAVING cluster_size > 1
