-- Registry records and the catalogue's links to them, with what differs.
WITH
records AS (
    SELECT DISTINCT 'urn:lsid:registry.example.org:names:' || id AS registry_id,
        lower(trim(coalesce(taxon_scientific_name_s_lower, ''), ' ')) AS name, lower(trim(coalesce(authors_t, ''), ' ')) AS authors
    FROM registry_records
),
links AS (SELECT DISTINCT value AS registry_id, name_id FROM name_identifiers WHERE kind = 'registry')
SELECT registry_id, name_id,
    CASE WHEN registry_id NOT IN (SELECT registry_id FROM records) THEN 'catalogue_only'
         WHEN EXISTS (
            SELECT 1 FROM records r JOIN name_records n ON n.id = links.name_id
            WHERE r.registry_id = links.registry_id AND r.name = lower(trim(n.name_alpha, ' '))
                AND r.authors = lower(trim(coalesce(n.authors, ''), ' '))) THEN 'same'
         ELSE 'differs' END AS finding
FROM links
UNION ALL
SELECT DISTINCT registry_id, NULL::BIGINT, 'registry_only' FROM records
WHERE registry_id NOT IN (SELECT registry_id FROM links)
