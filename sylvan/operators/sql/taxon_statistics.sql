-- Genera, species, infraspecific taxa and synonyms of every taxon with others below it.
WITH RECURSIVE
up(id, node_id) AS (
    SELECT t.id, p.id FROM taxon_nodes t JOIN taxon_nodes p ON p.id = t.parent_id
    UNION
    SELECT u.id, p.id FROM up u JOIN taxon_nodes t ON t.id = u.node_id JOIN taxon_nodes p ON p.id = t.parent_id
),
below AS (SELECT * FROM up WHERE id <> node_id),
named AS (
    SELECT t.id, n.name_alpha, n.rank
    FROM taxon_nodes t LEFT JOIN taxon_placements p ON p.id = t.taxon_name_id LEFT JOIN name_records n ON n.id = p.name_id
),
synonyms AS (SELECT taxon_id, name_id FROM taxon_placements WHERE id NOT IN (SELECT taxon_name_id FROM taxon_nodes)),
held AS (
    SELECT a.node_id, count(DISTINCT s.name_id) AS synonyms
    FROM (SELECT * FROM below UNION ALL SELECT id, id FROM taxon_nodes) a JOIN synonyms s ON s.taxon_id = a.id
    GROUP BY a.node_id
)
SELECT b.node_id, o.name_alpha, o.rank,
       count(*) FILTER (n.rank = 'genus') AS genera,
       count(*) FILTER (n.rank = 'species') AS species,
       count(*) FILTER (n.rank IN ('subspecies', 'variety', 'form')) AS infraspecific,
       coalesce(any_value(h.synonyms), 0) AS synonyms
FROM below b JOIN named n ON n.id = b.id JOIN named o ON o.id = b.node_id LEFT JOIN held h ON h.node_id = b.node_id
GROUP BY b.node_id, o.name_alpha, o.rank
