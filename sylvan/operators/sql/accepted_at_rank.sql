-- Accepted family names with their current ID, numbered by name.
SELECT row_number() OVER (ORDER BY n.name_alpha ASC NULLS FIRST, p.value) AS seq,
    p.value AS catalogue_id, n.name_alpha AS name
FROM name_records n
JOIN name_identifiers p ON p.id = n.prescribed_id AND p.kind = 'local'
WHERE n.rank = 'family'
  AND n.id IN (SELECT tp.name_id FROM taxon_placements tp JOIN taxon_nodes t ON t.taxon_name_id = tp.id)
