-- Every accepted family with the nearest order above it, numbered in
-- (order NULL first, family) order.
WITH RECURSIVE
climb(seed_id, node_id, depth) AS (
    SELECT p.name_id, t.parent_id, 1
    FROM taxon_placements p JOIN taxon_nodes t ON t.id = p.taxon_id
    WHERE t.parent_id <> t.id
    UNION ALL
    SELECT c.seed_id, t.parent_id, c.depth + 1
    FROM climb c JOIN taxon_nodes t ON t.id = c.node_id
    WHERE t.parent_id <> t.id AND c.depth < 1000
),
closure AS (
    SELECT c.seed_id, n.name_alpha, n.rank, c.depth
    FROM climb c
    JOIN taxon_nodes t ON t.id = c.node_id AND t.parent_id <> t.id
    JOIN taxon_placements ap ON ap.id = t.taxon_name_id
    JOIN name_records n ON n.id = ap.name_id
),
pairs AS (
    SELECT DISTINCT
        (SELECT arg_min(c.name_alpha, c.depth) FROM closure c WHERE c.seed_id = n.id AND c.rank = 'order') AS "order",
        n.name_alpha AS family
    FROM name_records n
    JOIN taxon_placements p ON p.name_id = n.id
    JOIN taxon_nodes t ON t.taxon_name_id = p.id
    WHERE n.rank = 'family'
)
SELECT row_number() OVER (ORDER BY "order" ASC NULLS FIRST, family ASC NULLS FIRST) AS seq, "order", family
FROM pairs
