-- Names without placement that are not deprecated, in the placed-name shape.
WITH cid AS (
    SELECT n.id AS name_id, i.value AS catalogue_id
    FROM name_records n JOIN name_identifiers i ON i.id = n.prescribed_id AND i.kind = 'local'
)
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
