-- Distinct (registry LSID, current ID) pairs of names that are not deprecated.
SELECT DISTINCT r.value AS registry_id, c.value AS name_id
FROM name_records n
JOIN name_identifiers c ON c.id = n.prescribed_id AND c.kind = 'local'
JOIN name_identifiers r ON r.name_id = n.id AND r.kind = 'registry'
WHERE n.status IS NOT NULL AND n.status <> 'deprecated'
  AND regexp_full_match(r.value, 'urn:lsid:registry\.example\.org:names:[0-9]+-[0-9]+')
