-- Every local identifier of a name other than its prescribed one.
SELECT row_number() OVER (ORDER BY n.name_alpha ASC NULLS FIRST, i.value) AS seq,
    i.value AS deduplicated_id, p.value AS prescribed_id, n.name_alpha AS name_canonical,
    n.authors AS authors_string, n.rank, n.status AS nomenclatural_status
FROM name_identifiers i
JOIN name_records n ON n.id = i.name_id
JOIN name_identifiers p ON p.id = n.prescribed_id AND p.kind = 'local'
WHERE i.kind = 'local' AND i.id <> p.id
