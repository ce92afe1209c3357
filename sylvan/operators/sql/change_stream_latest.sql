-- Per kind: distinct changes, distinct documents and the newest time.
SELECT kind, count(DISTINCT seq) AS changes, count(DISTINCT id) AS docs, max(modified) AS latest
FROM index_changes GROUP BY kind
