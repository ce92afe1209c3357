-- Written names and authors matched to the current name documents.
WITH
wanted AS (SELECT DISTINCT taxon_scientific_name_s_lower AS name, authors_t AS authors FROM registry_records),
docs AS (
    SELECT id, CASE role_s WHEN 'accepted' THEN id WHEN 'synonym' THEN accepted_id_s END AS accepted,
        lower(trim(regexp_replace(full_name_string_alpha_s, ' +', ' ', 'g'), ' ')) AS n,
        lower(trim(regexp_replace(coalesce(authors_string_s, ''), ' +', ' ', 'g'), ' ')) AS a
    FROM name_docs WHERE classification_id_s = '2025-06'
),
pairs AS (
    SELECT w.name, w.authors, d.id, d.accepted,
        d.a = lower(trim(regexp_replace(coalesce(w.authors, ''), ' +', ' ', 'g'), ' ')) AS full_match
    FROM wanted w LEFT JOIN docs d
        ON d.n = lower(trim(regexp_replace(w.name, ' +', ' ', 'g'), ' ')) AND d.n <> ''
),
staying AS (
    SELECT *, max(full_match) OVER (PARTITION BY name, authors) AS any_full FROM pairs
)
SELECT name, authors,
    CASE WHEN count(id) = 0 THEN 'none' WHEN count(id) > 1 THEN 'ambiguous' WHEN any_value(full_match) THEN 'full' ELSE 'name' END AS matched_by,
    CASE WHEN count(id) = 1 THEN min(id) END AS doc_id,
    CASE WHEN count(id) = 1 THEN min(accepted) END AS accepted_id
FROM staying WHERE NOT coalesce(any_full, false) OR full_match
GROUP BY name, authors
