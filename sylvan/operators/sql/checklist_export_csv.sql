-- Pending CSV export requests: each request's source checklist (synonyms of
-- the targets added when asked), as flat rows numbered in path order.
WITH RECURSIVE
docs AS (SELECT * FROM name_docs WHERE classification_id_s = '2025-06'),
req AS (
    SELECT r.id AS request_id, r.source_id, r.include_synonyms
    FROM export_requests r JOIN data_sources s ON s.id = r.source_id
    WHERE r.status < 1 AND r.export_format = 'csv'
),
probe AS (
    SELECT q.request_id, trim(sc.name_id, ' ') AS t
    FROM source_scores sc JOIN req q ON q.source_id = sc.source_id
),
keyed AS (
    SELECT *, CASE WHEN regexp_full_match(t, 'nam-[0-9]{10}') THEN t || '-2025-06' ELSE t END AS k FROM probe
),
retired AS (
    SELECT r AS retired_id, min(id) AS doc_id
    FROM (SELECT id, unnest(name_id_deduplicated_ss) AS r FROM docs) GROUP BY r
),
targets AS (
    SELECT DISTINCT k.request_id, coalesce(d.id, r.doc_id) AS doc_id
    FROM keyed k LEFT JOIN docs d ON d.id = k.k LEFT JOIN retired r ON r.retired_id = k.t
    WHERE coalesce(d.id, r.doc_id) IS NOT NULL
),
anchors AS (
    SELECT DISTINCT t.request_id, CASE WHEN d.role_s = 'synonym' THEN d.accepted_id_s ELSE d.id END AS anchor
    FROM targets t JOIN docs d ON d.id = t.doc_id WHERE d.role_s IN ('accepted', 'synonym')
),
up(request_id, doc_id, depth) AS (
    SELECT a.request_id, d.id, 0 FROM anchors a JOIN docs d ON d.id = a.anchor AND d.role_s = 'accepted'
    UNION ALL
    SELECT u.request_id, p.id, u.depth + 1
    FROM up u JOIN docs c ON c.id = u.doc_id
    JOIN docs p ON p.id = c.parent_id_s AND p.role_s = 'accepted'
    WHERE u.depth < 1000
),
syn AS (
    SELECT DISTINCT a.request_id, s.id AS doc_id
    FROM anchors a JOIN req q ON q.request_id = a.request_id AND q.include_synonyms = 1
    JOIN docs s ON s.accepted_id_s = a.anchor
),
context AS (
    SELECT request_id, doc_id, true AS featured FROM targets
    UNION
    SELECT request_id, doc_id, false FROM up
    UNION
    SELECT request_id, doc_id, false FROM syn
),
members AS (SELECT request_id, doc_id, bool_or(featured) AS featured FROM context GROUP BY ALL),
rows AS (
    SELECT m.request_id, d.name_id_s AS catalogue_id, d.role_s AS role,
        CASE WHEN d.role_s = 'accepted' THEN substr(d.parent_id_s, 1, 14)
             WHEN d.role_s = 'synonym' THEN substr(d.accepted_id_s, 1, 14) END AS parent_id,
        CASE WHEN d.role_s = 'accepted' THEN d.name_path_s
             WHEN d.role_s = 'synonym' THEN d.name_path_s || '$' || replace(d.full_name_string_alpha_s, ' ', '$') END AS path,
        m.featured, d.full_name_string_alpha_s AS alpha
    FROM members m JOIN docs d ON d.id = m.doc_id
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY path IS NOT NULL, string_split(path, '/'),
        role = 'synonym', coalesce(alpha, ''), catalogue_id) AS seq,
    catalogue_id, role AS taxonomic_status, featured::INTEGER AS named_in_list,
    CASE WHEN role = 'accepted' THEN parent_id END AS parent_id,
    CASE WHEN role = 'synonym' THEN parent_id END AS accepted_id,
    path AS name_path
FROM rows
