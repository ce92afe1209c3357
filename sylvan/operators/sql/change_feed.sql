-- Placed and unplaced recent changes with the full name, current ID and
-- editor, numbered in feed order.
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
    SELECT p.name_id AS seed_id, n.name_alpha, n.rank, 0 AS depth
    FROM taxon_placements p JOIN name_records n ON n.id = p.name_id
    UNION ALL
    SELECT c.seed_id, n.name_alpha, n.rank, c.depth
    FROM climb c
    JOIN taxon_nodes t ON t.id = c.node_id AND t.parent_id <> t.id
    JOIN taxon_placements ap ON ap.id = t.taxon_name_id
    JOIN name_records n ON n.id = ap.name_id
),
fo AS (
    SELECT n.id, n.name, n.rank, n.modified,
        (SELECT arg_min(c.name_alpha, c.depth) FROM closure c WHERE c.seed_id = n.id AND c.rank = 'family') AS family,
        (SELECT arg_min(c.name_alpha, c.depth) FROM closure c WHERE c.seed_id = n.id AND c.rank = 'order') AS "order"
    FROM name_records n
    WHERE n.id IN (SELECT name_id FROM taxon_placements)
),
placed AS (
    SELECT id, family, "order" FROM fo
    WHERE modified > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
),
recent_unplaced AS (
    SELECT id, CASE WHEN rank = 'genus' THEN name ELSE genus END AS genus_string
    FROM name_records
    WHERE id NOT IN (SELECT name_id FROM taxon_placements)
      AND modified > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
),
unplaced AS (
    SELECT DISTINCT r.id, g.family, g."order"
    FROM recent_unplaced r
    LEFT JOIN (SELECT DISTINCT name, family, "order" FROM fo WHERE rank = 'genus') g ON g.name = r.genus_string
    WHERE r.genus_string IS NOT NULL
),
changes AS (SELECT * FROM placed UNION ALL SELECT * FROM unplaced)
SELECT row_number() OVER (ORDER BY c."order" ASC NULLS FIRST, c.family ASC NULLS FIRST,
                                   n.modified DESC, n.id, c.family ASC NULLS FIRST) AS seq,
    i.value AS catalogue_id, e.name AS user_name, e.orcid_id AS user_orcid,
    n.*, c."order", c.family
FROM changes c
JOIN name_records n ON n.id = c.id
JOIN name_identifiers i ON i.id = n.prescribed_id AND i.kind = 'local'
JOIN editors e ON e.id = n.user_id
