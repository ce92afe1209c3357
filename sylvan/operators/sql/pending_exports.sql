-- Pending export requests of known sources, oldest first.
SELECT row_number() OVER (ORDER BY r.created, r.id) AS seq, r.id AS request_id, r.source_id,
    s.name AS source_name, r.export_format, r.include_synonyms
FROM export_requests r JOIN data_sources s ON s.id = r.source_id
WHERE r.status < 1
