-- Names whose placement, rank, genus or basionym contradicts the classification.
WITH RECURSIVE
ranks AS (
    SELECT unnest(['code', 'order', 'family', 'genus', 'species', 'subspecies', 'variety', 'form']) AS rank, unnest(range(8)) AS level
),
accepted AS (
    SELECT t.id AS node_id, t.parent_id, n.id, n.name, n.rank, n.genus
    FROM taxon_nodes t JOIN taxon_placements p ON p.id = t.taxon_name_id JOIN name_records n ON n.id = p.name_id
),
up(node_id, above, steps, seen) AS (
    SELECT t.id, p.id, 1, [t.id, p.id] FROM taxon_nodes t JOIN taxon_nodes p ON p.id = t.parent_id AND p.id <> t.id
    UNION ALL
    SELECT u.node_id, p.id, u.steps + 1, list_append(u.seen, p.id)
    FROM up u JOIN taxon_nodes t ON t.id = u.above JOIN taxon_nodes p ON p.id = t.parent_id
    WHERE NOT list_contains(u.seen, p.id)
),
genera AS (
    SELECT u.node_id, arg_min(a.name, u.steps) AS genus FROM up u JOIN accepted a ON a.node_id = u.above WHERE a.rank = 'genus' GROUP BY u.node_id
)
SELECT name_id AS id, 'placed_twice' AS finding FROM taxon_placements
WHERE name_id IN (SELECT id FROM name_records) GROUP BY name_id HAVING count(DISTINCT taxon_id) > 1
UNION ALL
SELECT id, 'deprecated_placed' FROM name_records WHERE status = 'deprecated' AND id IN (SELECT name_id FROM taxon_placements)
UNION ALL
SELECT DISTINCT c.id, 'rank'
FROM accepted c JOIN accepted p ON p.node_id = c.parent_id AND c.node_id <> p.node_id
JOIN ranks rc ON rc.rank = c.rank JOIN ranks rp ON rp.rank = p.rank
WHERE rp.level >= rc.level
UNION ALL
SELECT DISTINCT a.id, 'genus' FROM accepted a LEFT JOIN genera g USING (node_id)
WHERE a.genus IS NOT NULL AND a.genus IS DISTINCT FROM g.genus
UNION ALL
SELECT n.id, 'basionym' FROM name_records n JOIN name_records b ON b.id = n.basionym_id WHERE b.basionym_id IS NOT NULL
