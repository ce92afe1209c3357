-- Documents of the portal index that cite a name, source or facet value that does not exist.
WITH
latest AS (SELECT kind, id, arg_max(struct_pack(body), (modified, seq)).body AS body FROM index_changes GROUP BY kind, id),
readable AS (SELECT kind, id, body::JSON AS body FROM latest WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
cited AS (
    SELECT kind, id, 'name' AS link, body->>'$.name' AS missing FROM readable WHERE kind IN ('score', 'snippet', 'taxon')
    UNION
    SELECT kind, id, 'source', body->>'$.source' FROM readable WHERE kind IN ('score', 'snippet', 'facet_source', 'snippet_source')
    UNION
    SELECT kind, id, 'value', body->>'$.value' FROM readable WHERE kind = 'score'
    UNION
    SELECT kind, id, 'value', body->>'$.facet_value' FROM readable WHERE kind = 'facet_source'
    UNION
    SELECT kind, id, 'value', unnest(body->>'$.values[*]') FROM readable WHERE kind = 'taxon'
),
existing AS (
    SELECT 'name' AS link, name_id_s AS missing FROM name_docs WHERE classification_id_s = '2025-06'
    UNION
    SELECT 'source', id::VARCHAR FROM data_sources
    UNION
    SELECT 'value', v.id::VARCHAR FROM (SELECT unnest(facet_values) AS v FROM data_sources)
)
SELECT kind, id, link, missing FROM cited ANTI JOIN existing USING (link, missing) WHERE missing IS NOT NULL
UNION ALL
SELECT kind, id, 'body', NULL FROM latest WHERE (kind, id) NOT IN (SELECT (kind, id) FROM readable)
