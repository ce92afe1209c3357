-- Taxon nodes the root never reaches: orphans (a missing parent on the way)
-- and members or descendants of cycles.
WITH RECURSIVE
down(id) AS (
    SELECT id FROM taxon_nodes WHERE parent_id = id
    UNION ALL
    SELECT t.id FROM down d JOIN taxon_nodes t ON t.parent_id = d.id AND t.parent_id <> t.id
),
orph(id) AS (
    SELECT id FROM taxon_nodes
    WHERE parent_id IS NULL OR (parent_id <> id AND parent_id NOT IN (SELECT id FROM taxon_nodes))
    UNION ALL
    SELECT t.id FROM orph o JOIN taxon_nodes t ON t.parent_id = o.id AND t.parent_id <> t.id
)
SELECT t.id, t.parent_id, CASE WHEN t.id IN (SELECT id FROM orph) THEN 'orphan' ELSE 'cycle' END AS reason
FROM taxon_nodes t WHERE t.id NOT IN (SELECT id FROM down)
