-- Ancestor ids of every taxon node from the root down to its parent; orphans
-- and cycles are not reached and get NULL lists.
WITH RECURSIVE
down(id, ancestors) AS (
    SELECT id, []::BIGINT[] FROM taxon_nodes WHERE parent_id = id
    UNION ALL
    SELECT t.id, list_append(d.ancestors, t.parent_id)
    FROM down d JOIN taxon_nodes t ON t.parent_id = d.id AND t.parent_id <> t.id
    WHERE len(d.ancestors) < 1000
)
SELECT t.id, d.ancestors, len(d.ancestors)::INTEGER AS depth, d.id IS NOT NULL AS reached
FROM taxon_nodes t LEFT JOIN down d ON d.id = t.id
