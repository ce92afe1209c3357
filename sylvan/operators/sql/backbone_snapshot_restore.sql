-- Row count of each backbone table; published only when the name count lies
-- within the production bounds.
WITH c AS (
    SELECT 'name_records' AS table_name, count(*) AS rows FROM name_records
    UNION ALL SELECT 'name_identifiers', count(*) FROM name_identifiers
    UNION ALL SELECT 'taxon_placements', count(*) FROM taxon_placements
    UNION ALL SELECT 'taxon_nodes', count(*) FROM taxon_nodes
    UNION ALL SELECT 'editors', count(*) FROM editors
)
SELECT table_name, rows,
    (SELECT rows BETWEEN 1600000 AND 2000000 FROM c WHERE table_name = 'name_records') AS published
FROM c
