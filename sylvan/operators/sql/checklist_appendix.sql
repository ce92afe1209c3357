-- Source checklists: listed IDs resolved (document ID, else retired ID), each
-- target expanded to its accepted name and every ancestor document.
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
anchors AS (
    SELECT DISTINCT t.source_id, CASE WHEN d.role_s = 'synonym' THEN d.accepted_id_s ELSE d.id END AS anchor
    FROM targets t JOIN docs d ON d.id = t.doc_id WHERE d.role_s IN ('accepted', 'synonym')
),
up(source_id, doc_id, depth) AS (
    SELECT a.source_id, d.id, 0 FROM anchors a JOIN docs d ON d.id = a.anchor AND d.role_s = 'accepted'
    UNION ALL
    SELECT u.source_id, p.id, u.depth + 1
    FROM up u JOIN docs c ON c.id = u.doc_id
    JOIN docs p ON p.id = c.parent_id_s AND p.role_s = 'accepted'
    WHERE u.depth < 1000
),
context AS (
    SELECT source_id, doc_id, true AS featured FROM targets
    UNION
    SELECT source_id, doc_id, false FROM up
),
members AS (SELECT source_id, doc_id, bool_or(featured) AS featured FROM context GROUP BY ALL),
rows AS (
    SELECT m.source_id, d.name_id_s AS catalogue_id, d.full_name_string_plain_s AS name, d.role_s AS role,
        d.rank_s AS rank,
        CASE WHEN d.role_s = 'accepted' THEN substr(d.parent_id_s, 1, 14)
             WHEN d.role_s = 'synonym' THEN substr(d.accepted_id_s, 1, 14) END AS parent_id,
        CASE WHEN d.role_s = 'accepted' THEN d.name_path_s
             WHEN d.role_s = 'synonym' THEN d.name_path_s || '$' || replace(d.full_name_string_alpha_s, ' ', '$') END AS path,
        m.featured, d AS doc
    FROM members m JOIN docs d ON d.id = m.doc_id
)
SELECT source_id,
    row_number() OVER (PARTITION BY source_id ORDER BY role <> 'unplaced', name NULLS FIRST, catalogue_id) AS seq,
    role, name, catalogue_id
FROM rows WHERE role IN ('unplaced', 'deprecated')
