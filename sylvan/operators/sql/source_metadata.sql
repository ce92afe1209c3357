-- Per source: title and a description from source, facet and the facet value
-- with the smallest id.
WITH fv AS (
    SELECT sid, arg_min(v, v.id) AS v
    FROM (SELECT id AS sid, unnest(facet_values) AS v FROM data_sources)
    WHERE v.id IS NOT NULL GROUP BY sid
)
SELECT s.id AS source_id, s.name AS title,
    concat_ws(chr(10), s.description, s.name, f.v.facet_name, f.v.facet_description, f.v.name, f.v.description) AS description,
    s.snippet_category, s.snippet_language
FROM data_sources s LEFT JOIN fv f ON f.sid = s.id
