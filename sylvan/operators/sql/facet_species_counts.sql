-- Species below each document that carry each facet value.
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
up(id, above) AS (
    SELECT id, id FROM docs WHERE role_s = 'accepted'
    UNION
    SELECT u.id, p.id FROM up u JOIN docs d ON d.id = u.above JOIN docs p ON p.id = d.parent_id_s AND p.role_s = 'accepted'
),
carried AS (
    SELECT DISTINCT s.id AS species_id, fv.facet_value_id
    FROM per_taxon p JOIN fv ON fv.source_id = p.source_id JOIN up u ON u.id = p.taxon_doc
    JOIN docs s ON s.id = u.above AND s.rank_s = 'species'
)
SELECT u.above AS taxon_id, c.facet_value_id, d.rank_s AS rank, count(DISTINCT c.species_id) AS species
FROM carried c JOIN up u ON u.id = c.species_id AND u.above <> u.id JOIN docs d ON d.id = u.above
GROUP BY ALL
