-- The registry lookup file read back: one row per registry ID, the smallest
-- catalogue ID kept, in registry ID order.
WITH pairs AS (
    SELECT DISTINCT r.value AS registry_id, c.value AS name_id
    FROM name_records n
    JOIN name_identifiers c ON c.id = n.prescribed_id AND c.kind = 'local'
    JOIN name_identifiers r ON r.name_id = n.id AND r.kind = 'registry'
    WHERE n.status IS NOT NULL AND n.status <> 'deprecated'
      AND regexp_full_match(r.value, 'urn:lsid:registry\.example\.org:names:[0-9]+-[0-9]+')
),
one AS (SELECT registry_id, min(name_id) AS name_id FROM pairs GROUP BY registry_id)
SELECT row_number() OVER (ORDER BY registry_id) AS seq, registry_id, name_id FROM one
