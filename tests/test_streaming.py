"""Streaming index sync: restart, replay and equality with the batch result.

The change rows are made up for the test: equal times, a late row, an exact
replay and many changes of one document.
"""

import datetime as dt
import os

from sylvan.jobs import sync
from sylvan.operators.sync import latest
from sylvan.streaming import index_sync as stream

T0 = dt.datetime(2025, 1, 1)


def _batches():
    return [
        [("facet", "f1", T0, 1, "a"), ("score", "s1", T0, 2, "b"), ("score", "s1", T0, 3, "c")],
        [("score", "s1", T0 - dt.timedelta(days=1), 4, "late"), ("taxon", "t1", T0, 5, "d")],
        [("score", "s1", T0, 3, "c"), ("facet", "f1", T0 + dt.timedelta(hours=1), 6, "e")],
        [],
    ]


def _write(spark, folder, i, rows):
    spark.createDataFrame(rows, stream.CHANGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i}.parquet"))


def test_restart_and_replay_equal_batch(spark, scratch):
    src = os.path.join(scratch, "changes")
    root = os.path.join(scratch, "index")
    ckpt = os.path.join(scratch, "ckpt")
    batches = _batches()
    for i, rows in enumerate(batches[:2]):
        _write(spark, src, i, rows)
    changes = stream.change_stream(spark, src, "*.parquet", files_per_batch=1, recursive=True)
    stream.run_index_sync(spark, changes, root, ckpt).awaitTermination()
    first = {(r.kind, r.id): r.seq for r in stream.read_index(spark, root).collect()}
    assert first == {("facet", "f1"): 1, ("score", "s1"): 3, ("taxon", "t1"): 5}
    for i, rows in enumerate(batches[2:], start=2):
        _write(spark, src, i, rows)
    changes = stream.change_stream(spark, src, "*.parquet", files_per_batch=1, recursive=True)
    stream.run_index_sync(spark, changes, root, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in stream.read_index(spark, root).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], stream.CHANGE_SCHEMA)
    want = sorted(tuple(r) for r in latest(everything).collect())
    assert got == want


def test_change_stats_count_distinct(spark, scratch):
    src = os.path.join(scratch, "changes")
    for i, rows in enumerate(_batches()):
        _write(spark, src, i, rows)
    root = os.path.join(scratch, "stats")
    changes = stream.change_stream(spark, src, "*.parquet", files_per_batch=1, recursive=True)
    for q in stream.run_change_stats(spark, changes, root, os.path.join(scratch, "ckpt")):
        q.awaitTermination()
    got = {r.kind: (r.changes, r.docs, r.latest) for r in stream.read_change_stats(spark, root).collect()}
    assert got == {
        "facet": (2, 1, T0 + dt.timedelta(hours=1)),
        "score": (3, 1, T0),
        "taxon": (1, 1, T0),
    }


def _ids(spark, root):
    index = stream.read_index(spark, root)
    return sorted(r.id for r in index.collect()) if index is not None else None


def test_later_kinds_wait_for_earlier_ones(spark, scratch):
    def rows(*changes):
        return spark.createDataFrame([(kind, f"{kind}-{seq}", T0, seq, "x") for seq, kind in changes], stream.CHANGE_SCHEMA)

    stream.hold_batch(rows((1, "score"), (2, "taxon")), 0, scratch)
    assert _ids(spark, scratch) is None
    stream.hold_batch(rows((3, "facet"), (4, "other")), 1, scratch)  # an earlier kind that comes late
    seen = []
    while stream.release_next(spark, scratch) is not None:
        seen.append(_ids(spark, scratch))
    assert seen == [["facet-3"], ["facet-3", "score-1"], ["facet-3", "score-1", "taxon-2"], ["facet-3", "other-4", "score-1", "taxon-2"]]
    stream.hold_batch(rows((3, "facet"), (4, "other")), 1, scratch)  # the same batch again
    assert stream.release_next(spark, scratch) is None
    stream.hold_batch(rows((5, "facet")), 2, scratch)
    stream.merge_index(spark, scratch)
    assert _ids(spark, scratch) == seen[-1]
    assert stream.release_next(spark, scratch) == 0 and "facet-5" in _ids(spark, scratch)


def test_only_changed_taxa_are_pushed(spark, scratch):
    stream.hold_batch(spark.createDataFrame([("facet", "f", T0, 1, "x"), ("taxon", "a", T0, 9, "old")], stream.CHANGE_SCHEMA), 0, scratch)
    taxa = lambda *rows: spark.createDataFrame([(0, *r) for r in rows], "run int, taxon_id string, body string")
    push = lambda *rows: sorted(r.taxon_id for r in stream.push_taxa(taxa(*rows), scratch, T0 - dt.timedelta(days=1)).collect())
    assert push(("a", "new"), ("b", "x")) == ["a", "b"]
    assert push(("a", "new"), ("b", "x")) == []
    assert push(("a", "new"), ("b", "y"), ("c", "z")) == ["b", "c"]
    assert {r.id: r.body for r in stream.read_index(spark, scratch).collect()} == {"f": "x", "a": "new", "b": "y", "c": "z"}


def test_change_table_may_be_a_folder_of_files(spark, scratch):
    rows = [row for batch in _batches() for row in batch]
    spark.createDataFrame(rows, stream.CHANGE_SCHEMA).repartition(3).write.parquet(os.path.join(scratch, "index_changes.parquet"))
    assert {(r.kind, r.id): r.seq for r in sync.portal_index_sync(spark, scratch).collect()} == {("facet", "f1"): 6, ("score", "s1"): 3, ("taxon", "t1"): 5}
    assert {r.kind: r.changes for r in sync.change_stream_latest(spark, scratch).collect()} == {"facet": 2, "score": 3, "taxon": 1}
