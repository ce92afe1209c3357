-- Facet values of the taxa named by every 50th current document in ID order.
WITH RECURSIVE
docs AS (SELECT * FROM name_docs WHERE classification_id_s = '2025-06'),
probe AS (
    SELECT source_id, name_id AS input_id, trim(name_id, ' ') AS t FROM source_scores
),
keyed AS (
    SELECT *, CASE WHEN regexp_full_match(t, 'nam-[0-9]{10}') THEN t || '-2025-06' ELSE t END AS k FROM probe
),
retired AS (
    SELECT r AS retired_id, min(id) AS doc_id
    FROM (SELECT id, unnest(name_id_deduplicated_ss) AS r FROM docs) GROUP BY r
),
resolved AS (
    SELECT k.source_id, k.input_id, coalesce(d.id, r.doc_id) AS doc_id,
        CASE WHEN d.id IS NOT NULL THEN 'id' WHEN r.doc_id IS NOT NULL THEN 'retired' END AS matched_by
    FROM keyed k LEFT JOIN docs d ON d.id = k.k LEFT JOIN retired r ON r.retired_id = k.t
),
targets AS (SELECT DISTINCT source_id, doc_id FROM resolved WHERE doc_id IS NOT NULL),
per_taxon AS (
    SELECT DISTINCT CASE WHEN d.role_s = 'synonym' THEN d.accepted_id_s ELSE d.id END AS taxon_doc, t.source_id
    FROM targets t JOIN docs d ON d.id = t.doc_id WHERE d.role_s IN ('accepted', 'synonym')
),
fv AS (SELECT id AS source_id, unnest(facet_values).id AS facet_value_id FROM data_sources),
asked AS (
    SELECT CASE WHEN role_s = 'synonym' THEN accepted_id_s ELSE id END AS taxon_doc
    FROM (SELECT *, row_number() OVER (ORDER BY id) AS n FROM docs) WHERE n % 50 = 0
)
SELECT a.name_id_s AS taxon_id,
    coalesce(list_sort(list_distinct(list({'facet_value_id': fv.facet_value_id, 'source_id': p.source_id})
        FILTER (WHERE fv.facet_value_id IS NOT NULL))), []) AS "values"
FROM per_taxon p
JOIN docs a ON a.id = p.taxon_doc AND a.role_s = 'accepted'
LEFT JOIN fv ON fv.source_id = p.source_id
WHERE a.id IN (SELECT taxon_doc FROM asked)
GROUP BY a.name_id_s
