-- Every placed name with role, IDs and taxon flags.
WITH cid AS (
    SELECT n.id AS name_id, i.value AS catalogue_id
    FROM name_records n JOIN name_identifiers i ON i.id = n.prescribed_id AND i.kind = 'local'
)
SELECT tp.taxon_id AS taxon_db_id, c.catalogue_id,
    CASE WHEN tp.id IN (SELECT taxon_name_id FROM taxon_nodes) THEN 'accepted' ELSE 'synonym' END AS role,
    pc.catalogue_id AS parent_catalogue_id, bc.catalogue_id AS basionym_catalogue_id,
    r.value AS registry_id, n.rank AS rank_string, n.name AS name_string, n.*,
    t.is_hybrid, t.is_fossil
FROM taxon_placements tp
JOIN name_records n ON n.id = tp.name_id
JOIN cid c ON c.name_id = n.id
JOIN taxon_nodes t ON t.id = tp.taxon_id
JOIN taxon_nodes pt ON pt.id = t.parent_id
JOIN taxon_placements pp ON pp.id = pt.taxon_name_id
JOIN cid pc ON pc.name_id = pp.name_id
LEFT JOIN cid bc ON bc.name_id = n.basionym_id
LEFT JOIN name_identifiers r ON r.id = n.preferred_registry_id AND r.kind = 'registry'
