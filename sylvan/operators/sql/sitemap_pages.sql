-- Non-deprecated names with a current ID in name order, in pages of 45,000.
WITH ordered AS (
    SELECT row_number() OVER (ORDER BY n.name_alpha ASC NULLS FIRST, p.value) - 1 AS position, p.value AS catalogue_id
    FROM name_records n
    JOIN name_identifiers p ON p.id = n.prescribed_id AND p.kind = 'local'
    WHERE n.status IS NOT NULL AND n.status <> 'deprecated'
)
SELECT position // 45000 AS page, position,
    'https://list.example.org/taxon/' || catalogue_id || '-2025-06' AS loc,
    DATE '2025-06-30' AS lastmod, 'yearly' AS changefreq
FROM ordered
