"""Index sync on made-up changes: equal times at the mark, a late row, a replay, an empty batch."""

import datetime as dt

from sylvan.operators import sync

T0 = dt.datetime(2025, 6, 1)
T1 = dt.datetime(2025, 6, 5)
SCHEMA = "kind string, id string, modified timestamp_ntz, seq bigint, body string"


def _rows(df):
    return sorted((r.kind, r.id, r.seq) for r in df.collect())


def test_sync_cases(spark):
    index = spark.createDataFrame([("facet", "f1", T0, 1, "a"), ("score", "s1", T0, 2, "b")], SCHEMA)
    changes = spark.createDataFrame(
        [
            ("facet", "f1", T0, 3, "c"),  # same time as the mark, later seq: taken
            ("score", "s2", T0 - dt.timedelta(days=1), 4, "late"),  # older than the mark: missed
            ("score", "s1", T0, 2, "b"),  # replay of the stored row: no change
            ("snippet", "n1", T1, 5, "d"),  # kind without a mark: taken
        ],
        SCHEMA,
    )
    marks = {r.kind: r.since for r in sync.sync_watermarks(index).collect()}
    assert marks == {"facet": T0, "score": T0}
    after = sync.incremental_sync(changes, index)
    assert _rows(after) == [("facet", "f1", 3), ("score", "s1", 2), ("snippet", "n1", 5)]
    again = sync.incremental_sync(changes, after)
    assert _rows(again) == _rows(after)
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(sync.incremental_sync(empty, index)) == _rows(index)
    assert _rows(sync.dependency_gated_sync(changes, index)) == [("facet", "f1", 3)]
    assert _rows(sync.dependency_gated_sync(changes, after)) == []
    rebuilt = sync.full_reindex(changes, index, "score")
    assert _rows(rebuilt) == [("score", "s1", 2), ("score", "s2", 4)]
    kept = sync.full_reindex(changes, index, "facet")
    assert _rows(kept) == [("facet", "f1", 3)]
