-- The classification depth-first: each row's key is the list of
-- (slot, name, ID) steps from the root, slot 0 for accepted children, 1 for
-- synonyms of the children, 2 for unplaced names under a genus.
WITH RECURSIVE
cid AS (
    SELECT n.id AS name_id, i.value AS catalogue_id
    FROM name_records n JOIN name_identifiers i ON i.id = n.prescribed_id AND i.kind = 'local'
),
node AS (
    SELECT t.id, t.parent_id, n.name_alpha, n.name, n.rank, c.catalogue_id
    FROM taxon_nodes t
    JOIN taxon_placements p ON p.id = t.taxon_name_id
    JOIN name_records n ON n.id = p.name_id
    LEFT JOIN cid c ON c.name_id = n.id
),
walk(id, path) AS (
    SELECT id, [{'slot': 0, 'name_alpha': name_alpha, 'catalogue_id': catalogue_id}]
    FROM node WHERE parent_id = id
    UNION ALL
    SELECT n.id, list_append(w.path, {'slot': 0, 'name_alpha': n.name_alpha, 'catalogue_id': n.catalogue_id})
    FROM walk w JOIN node n ON n.parent_id = w.id AND n.parent_id <> n.id
    WHERE len(w.path) < 1000
),
placed AS (
    SELECT tp.taxon_id AS taxon_db_id, c.catalogue_id,
        CASE WHEN tp.id IN (SELECT taxon_name_id FROM taxon_nodes) THEN 'accepted' ELSE 'synonym' END AS role,
        pc.catalogue_id AS parent_catalogue_id, bc.catalogue_id AS basionym_catalogue_id,
        r.value AS registry_id, n.rank AS rank_string, n.name AS name_string, n.*,
        t.is_hybrid, t.is_fossil, t.parent_id AS parent_node
    FROM taxon_placements tp
    JOIN name_records n ON n.id = tp.name_id
    JOIN cid c ON c.name_id = n.id
    JOIN taxon_nodes t ON t.id = tp.taxon_id
    JOIN taxon_nodes pt ON pt.id = t.parent_id
    JOIN taxon_placements pp ON pp.id = pt.taxon_name_id
    JOIN cid pc ON pc.name_id = pp.name_id
    LEFT JOIN cid bc ON bc.name_id = n.basionym_id
    LEFT JOIN name_identifiers r ON r.id = n.preferred_registry_id AND r.kind = 'registry'
),
loose AS (
    SELECT NULL::BIGINT AS taxon_db_id, c.catalogue_id, 'unplaced' AS role,
        NULL::VARCHAR AS parent_catalogue_id, bc.catalogue_id AS basionym_catalogue_id,
        r.value AS registry_id, n.rank AS rank_string, n.name AS name_string, n.*,
        NULL::BOOLEAN AS is_hybrid, NULL::BOOLEAN AS is_fossil
    FROM name_records n
    JOIN cid c ON c.name_id = n.id
    LEFT JOIN cid bc ON bc.name_id = n.basionym_id
    LEFT JOIN name_identifiers r ON r.id = n.preferred_registry_id AND r.kind = 'registry'
    WHERE n.id NOT IN (SELECT name_id FROM taxon_placements)
      AND n.status IS NOT NULL AND n.status <> 'deprecated'
),
keyed AS (
    SELECT p.* EXCLUDE (parent_node), w.path AS sort_key
    FROM placed p JOIN walk w ON w.id = p.taxon_db_id
    WHERE p.role = 'accepted'
    UNION ALL
    SELECT p.* EXCLUDE (parent_node),
        CASE WHEN p.parent_node = p.taxon_db_id
             THEN [{'slot': 1, 'name_alpha': p.name_alpha, 'catalogue_id': p.catalogue_id}]
             ELSE list_append(w.path, {'slot': 1, 'name_alpha': p.name_alpha, 'catalogue_id': p.catalogue_id}) END
    FROM placed p
    JOIN walk me ON me.id = p.taxon_db_id
    LEFT JOIN walk w ON w.id = p.parent_node
    WHERE p.role = 'synonym'
    UNION ALL
    SELECT l.*, list_append(w.path, {'slot': 2, 'name_alpha': l.name_alpha, 'catalogue_id': l.catalogue_id})
    FROM loose l
    JOIN node g ON g.rank = 'genus' AND g.name = l.genus
    JOIN walk w ON w.id = g.id
)
SELECT row_number() OVER (ORDER BY sort_key, catalogue_id, taxon_db_id NULLS FIRST) AS seq, * EXCLUDE (sort_key)
FROM keyed
