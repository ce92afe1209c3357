-- What became of each name between versions 2024-12 and 2025-06.
WITH
states AS (
    SELECT *, CASE role_s WHEN 'accepted' THEN name_id_s WHEN 'synonym' THEN left(accepted_id_s, 14) END AS accepted
    FROM name_docs
),
old AS (SELECT * FROM states WHERE classification_id_s = '2024-12' QUALIFY row_number() OVER (PARTITION BY name_id_s ORDER BY id) = 1),
new AS (SELECT * FROM states WHERE classification_id_s = '2025-06' QUALIFY row_number() OVER (PARTITION BY name_id_s ORDER BY id) = 1),
listed AS (SELECT unnest(name_id_deduplicated_ss) AS retired, id, name_id_s, role_s, accepted FROM states WHERE classification_id_s = '2025-06'),
heirs AS (SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY retired ORDER BY id) = 1)
SELECT name_id_s AS name_id, 'added' AS change, NULL AS old_role, role_s AS new_role, NULL AS old_accepted, accepted AS new_accepted, NULL AS merged_into
FROM new WHERE name_id_s NOT IN (SELECT name_id_s FROM old)
UNION ALL
SELECT o.name_id_s, CASE WHEN h.id IS NULL THEN 'removed' ELSE 'merged' END, o.role_s, h.role_s, o.accepted, h.accepted, h.name_id_s
FROM old o LEFT JOIN heirs h ON h.retired = o.name_id_s WHERE o.name_id_s NOT IN (SELECT name_id_s FROM new)
UNION ALL
SELECT o.name_id_s, CASE WHEN o.role_s <> n.role_s THEN 'role' ELSE 'accepted' END, o.role_s, n.role_s, o.accepted, n.accepted, NULL
FROM old o JOIN new n USING (name_id_s) WHERE o.role_s <> n.role_s OR o.accepted IS DISTINCT FROM n.accepted
