-- Deprecated names with their current ID, numbered by name.
SELECT row_number() OVER (ORDER BY n.name_alpha ASC NULLS FIRST, p.value) AS seq,
    p.value AS catalogue_id, n.name_alpha AS name_canonical, n.authors AS authors_string,
    n.rank, n.status AS nomenclatural_status
FROM name_records n
JOIN name_identifiers p ON p.id = n.prescribed_id AND p.kind = 'local'
WHERE n.status = 'deprecated'
