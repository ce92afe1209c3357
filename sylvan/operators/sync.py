"""Keeping the portal's search index in step with the change stream.

Index and change rows share one shape: ``(kind, id, modified, seq, body)``.
The winning row of a document is the one with the greatest ``(modified, seq)``;
an exact replay carries the same ``seq`` and so changes nothing. Every
"latest per document" step is a ``max_by`` aggregation, which Spark combines
map-side, so a document changed very often costs no more than one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.functions.time import ntz

COLUMNS = ["kind", "id", "modified", "seq", "body"]

# Sync kind of each stored kind: the two source kinds share one mark.
SYNC_KIND = {
    "facet": "facet",
    "facet_source": "sources",
    "snippet_source": "sources",
    "score": "score",
    "snippet": "snippet",
}

# Dependency order: a kind is released only when all earlier groups are current.
RELEASE_ORDER = {
    "facet": 0,
    "facet_source": 1,
    "snippet_source": 1,
    "score": 2,
    "snippet": 3,
    "taxon": 4,
}

# Kinds rebuilt by replaying every change on top of the index (stale documents
# stay), and kinds whose documents are deleted before the replay.
KEEP_STALE = ("facet", "facet_source", "snippet_source")
DROP_STALE = ("score", "snippet")

DEFAULT_AS_OF = dt.datetime(2025, 7, 1)


def _map(mapping: dict, col: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[col]


def latest(rows: DataFrame) -> DataFrame:
    """One row per ``(kind, id)``: the one with the greatest ``(modified, seq)``."""
    return (
        rows.groupBy("kind", "id")
        .agg(F.max_by(F.struct(*COLUMNS), F.struct("modified", "seq")).alias("r"))
        .select("r.*")
    )


def initial_index(changes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """The index as it stood ``days`` before ``as_of``: the latest earlier row per document."""
    return latest(changes.filter(F.col("modified") < ntz(as_of - dt.timedelta(days=days))))


def sync_watermarks(index: DataFrame) -> DataFrame:
    """``(kind, since)``: the newest modification time per sync kind in the index.

    ``sources`` takes the greater of the facet-source and snippet-source
    marks. Kinds absent from the index have no mark.
    """
    return (
        index.select(_map(SYNC_KIND, F.col("kind")).alias("kind"), "modified")
        .filter(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(F.max("modified").alias("since"))
    )


def _since_mark(changes: DataFrame, index: DataFrame) -> DataFrame:
    """Changes at or after their kind's mark; kinds without a mark pass whole.

    There is one mark per sync kind (at most four rows), so the join is a
    broadcast of a bounded table.
    """
    marks = sync_watermarks(index).select(F.col("kind").alias("_sk"), "since")
    tagged = changes.withColumn("_sk", _map(SYNC_KIND, F.col("kind")))
    return (
        tagged.join(F.broadcast(marks), "_sk", "left")
        .filter(F.col("since").isNull() | (F.col("modified") >= F.col("since")))
        .select(*COLUMNS)
    )


def incremental_sync(changes: DataFrame, index: DataFrame) -> DataFrame:
    """The index after taking every change at or after its kind's mark.

    A change replaces the stored row only when its ``(modified, seq)`` is
    greater, so running the sync twice, or on an empty batch, changes nothing.
    Changes older than the mark are not seen by this batch form.
    """
    return latest(index.select(*COLUMNS).unionByName(_since_mark(changes, index)))


def pending_changes(changes: DataFrame, index: DataFrame) -> DataFrame:
    """Latest changes since the marks that beat the stored row of their document."""
    fresh = latest(_since_mark(changes, index))
    stored = index.select(
        F.col("kind").alias("_k"), F.col("id").alias("_i"), F.col("modified").alias("_m"), F.col("seq").alias("_s")
    )
    beats = F.col("_k").isNull() | (F.struct("modified", "seq") > F.struct("_m", "_s"))
    return (
        fresh.join(stored, (F.col("kind") == F.col("_k")) & (F.col("id") == F.col("_i")), "left")
        .filter(beats)
        .select(*COLUMNS)
    )


def dependency_gated_sync(changes: DataFrame, index: DataFrame) -> DataFrame:
    """Pending changes of the first kind group, in dependency order, that has any.

    Facets come first, then sources, scores, snippets and taxa, so nothing is
    released that refers to a document not yet in the index.
    """
    pending = pending_changes(changes, index).withColumn("_rank", _map(RELEASE_ORDER, F.col("kind")))
    first = pending.agg(F.min("_rank").alias("_first"))
    return pending.join(F.broadcast(first), F.col("_rank") == F.col("_first")).select(*COLUMNS)


def full_reindex(changes: DataFrame, index: DataFrame, kind: str) -> DataFrame:
    """Rebuild one kind from time zero.

    Facets and sources replay every change over the index, so documents gone
    from the source survive; scores and snippets are dropped first and rebuilt
    from the changes alone.
    """
    mine = changes.filter(F.col("kind") == kind).select(*COLUMNS)
    if kind in DROP_STALE:
        return latest(mine)
    return latest(index.filter(F.col("kind") == kind).select(*COLUMNS).unionByName(mine))
