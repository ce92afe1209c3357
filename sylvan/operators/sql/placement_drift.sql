-- Names added, removed or moved between the two latest well-formed snapshots.
WITH stamps AS (
    SELECT DISTINCT snapshot FROM family_placements
    WHERE regexp_full_match(snapshot, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(snapshot, '%Y-%m-%d') IS NOT NULL
    ORDER BY snapshot DESC LIMIT 2
),
cur AS (SELECT DISTINCT name_id, family FROM family_placements WHERE snapshot = (SELECT max(snapshot) FROM stamps)),
prev AS (SELECT DISTINCT name_id, family FROM family_placements WHERE snapshot = (SELECT min(snapshot) FROM stamps))
SELECT coalesce(p.name_id, c.name_id) AS name_id, p.family AS old_family, c.family AS new_family,
    CASE WHEN p.name_id IS NULL THEN 'added' WHEN c.name_id IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM prev p FULL JOIN cur c ON c.name_id = p.name_id
WHERE p.name_id IS NULL OR c.name_id IS NULL OR p.family IS DISTINCT FROM c.family
