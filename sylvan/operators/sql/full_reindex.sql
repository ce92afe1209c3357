-- Every kind rebuilt from time zero: facets and sources over the index,
-- scores and snippets from the changes alone.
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
SELECT r.* FROM (
    SELECT arg_max(struct_pack(kind, id, modified, seq, body), (modified, seq)) AS r
    FROM (
        SELECT * FROM idx_rows WHERE kind IN ('facet', 'facet_source', 'snippet_source')
        UNION ALL
        SELECT * FROM changes WHERE kind IN ('facet', 'facet_source', 'snippet_source', 'score', 'snippet')
    ) GROUP BY kind, id
)
