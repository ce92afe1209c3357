-- The index built from the whole change stream: the greatest (modified, seq)
-- per document.
SELECT r.* FROM (
    SELECT arg_max(struct_pack(kind, id, modified, seq, body), (modified, seq)) AS r FROM index_changes GROUP BY kind, id
)
