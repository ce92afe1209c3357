-- Pending changes of the first kind group, in dependency order, that has any.
WITH
changes AS (SELECT DISTINCT kind, id, modified, seq, body FROM index_changes),
idx AS (
    SELECT kind, id, arg_max(struct_pack(kind, id, modified, seq, body), (modified, seq)) AS r
    FROM changes WHERE modified < TIMESTAMP '2025-06-01 00:00:00' GROUP BY kind, id
),
idx_rows AS (SELECT r.* FROM idx),
marks AS (
    SELECT CASE kind WHEN 'facet_source' THEN 'sources' WHEN 'snippet_source' THEN 'sources' ELSE kind END AS sk,
        max(modified) AS since
    FROM idx_rows WHERE kind IN ('facet', 'facet_source', 'snippet_source', 'score', 'snippet') GROUP BY sk
),
since_mark AS (
    SELECT c.* FROM changes c
    LEFT JOIN marks m ON m.sk = CASE c.kind WHEN 'facet_source' THEN 'sources' WHEN 'snippet_source' THEN 'sources' ELSE c.kind END
    WHERE m.since IS NULL OR c.modified >= m.since
)
, fresh AS (
    SELECT r.* FROM (
        SELECT arg_max(struct_pack(kind, id, modified, seq, body), (modified, seq)) AS r FROM since_mark GROUP BY kind, id
    )
),
pending AS (
    SELECT f.*, CASE f.kind WHEN 'facet' THEN 0 WHEN 'facet_source' THEN 1 WHEN 'snippet_source' THEN 1
        WHEN 'score' THEN 2 WHEN 'snippet' THEN 3 WHEN 'taxon' THEN 4 END AS grp
    FROM fresh f LEFT JOIN idx_rows i ON i.kind = f.kind AND i.id = f.id
    WHERE i.id IS NULL OR (f.modified, f.seq) > (i.modified, i.seq)
)
SELECT kind, id, modified, seq, body FROM pending WHERE grp = (SELECT min(grp) FROM pending)
