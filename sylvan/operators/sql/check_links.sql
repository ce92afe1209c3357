-- Parent and basionym IDs cited by the name export that are not in it.
WITH cid AS (
    SELECT n.id AS name_id, i.value AS catalogue_id
    FROM name_records n JOIN name_identifiers i ON i.id = n.prescribed_id AND i.kind = 'local'
),
placed AS (
    SELECT c.catalogue_id, pc.catalogue_id AS parent_catalogue_id, bc.catalogue_id AS basionym_catalogue_id
    FROM taxon_placements tp
    JOIN name_records n ON n.id = tp.name_id
    JOIN cid c ON c.name_id = n.id
    JOIN taxon_nodes t ON t.id = tp.taxon_id
    JOIN taxon_nodes pt ON pt.id = t.parent_id
    JOIN taxon_placements pp ON pp.id = pt.taxon_name_id
    JOIN cid pc ON pc.name_id = pp.name_id
    LEFT JOIN cid bc ON bc.name_id = n.basionym_id
),
loose AS (
    SELECT c.catalogue_id, NULL::VARCHAR AS parent_catalogue_id, bc.catalogue_id AS basionym_catalogue_id
    FROM name_records n
    JOIN cid c ON c.name_id = n.id
    LEFT JOIN cid bc ON bc.name_id = n.basionym_id
    WHERE n.id NOT IN (SELECT name_id FROM taxon_placements)
      AND n.status IS NOT NULL AND n.status <> 'deprecated'
),
rows AS (SELECT * FROM placed UNION ALL SELECT * FROM loose),
cited AS (
    SELECT catalogue_id, 'parent' AS link, parent_catalogue_id AS missing_id FROM rows WHERE parent_catalogue_id IS NOT NULL
    UNION ALL
    SELECT catalogue_id, 'basionym', basionym_catalogue_id FROM rows WHERE basionym_catalogue_id IS NOT NULL
)
SELECT DISTINCT * FROM cited WHERE missing_id NOT IN (SELECT catalogue_id FROM rows)
