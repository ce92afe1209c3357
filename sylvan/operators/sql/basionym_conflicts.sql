-- Names tied by basionym links, in groups that are placed on several taxa.
WITH RECURSIVE
links AS (
    SELECT n.id AS a, b.id AS b FROM name_records n JOIN name_records b ON b.id = n.basionym_id
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(a, b) AS (
    SELECT id, id FROM name_records
    UNION
    SELECT r.a, w.b FROM reach r JOIN both_ways w ON w.a = r.b
),
groups AS (SELECT a AS id, min(b) AS group_id FROM reach GROUP BY a),
placed AS (
    SELECT DISTINCT g.group_id, n.id, n.name_alpha, p.taxon_id
    FROM taxon_placements p JOIN name_records n ON n.id = p.name_id JOIN groups g ON g.id = n.id
)
SELECT * FROM placed
WHERE group_id IN (SELECT group_id FROM placed GROUP BY group_id HAVING count(DISTINCT taxon_id) > 1)
