"""Index sync and taxon-value jobs over the tables under ``tables``.

The index starts as it stood 30 days before the as-of instant (the latest
earlier change per document); the change stream is the whole change table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import sync
from sylvan.operators import values as vals
from sylvan.plans.numbering import with_global_seq
from sylvan.plans.storage import work_dir
from sylvan.sinks.files import list_dir
from sylvan.sources.name_docs import scan_checklists
from sylvan.sources.tables import read_table
from sylvan.streaming import index_sync as stream


def _changes(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    changes = read_table(spark, tables, "index_changes").select(*sync.COLUMNS)
    return changes, sync.initial_index(changes)


def sync_watermarks(spark: SparkSession, tables: str) -> DataFrame:
    """The mark each sync kind starts from."""
    _, index = _changes(spark, tables)
    return sync.sync_watermarks(index)


def incremental_sync(spark: SparkSession, tables: str) -> DataFrame:
    """The index after one incremental sync of every kind."""
    changes, index = _changes(spark, tables)
    return sync.incremental_sync(changes, index)


def full_reindex(spark: SparkSession, tables: str) -> DataFrame:
    """Every kind rebuilt from time zero, each by its own rule."""
    changes, index = _changes(spark, tables)
    out = None
    for kind in (*sync.KEEP_STALE, *sync.DROP_STALE):
        part = sync.full_reindex(changes, index, kind)
        out = part if out is None else out.unionByName(part)
    return out


def dependency_gated_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Pending changes of the first kind group in dependency order that has any."""
    changes, index = _changes(spark, tables)
    return sync.dependency_gated_sync(changes, index)


def _stream_of(spark: SparkSession, tables: str) -> DataFrame:
    """The change table as a stream, whether it is one file or a folder of files."""
    name = "index_changes.parquet"
    if (name, True) in ((entry, is_folder) for entry, is_folder, _ in list_dir(spark, tables)):
        return stream.change_stream(spark, f"{tables.rstrip('/')}/{name}", "*")
    return stream.change_stream(spark, tables, name)


def portal_index_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the whole change table into a fresh index and read the index back."""
    root = work_dir(spark, "portal-index")
    query = stream.run_index_sync(spark, _stream_of(spark, tables), root, os.path.join(root, "_stream"))
    query.awaitTermination()
    return stream.read_index(spark, root)


def change_stream_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Per-kind change and document counts and newest time, maintained over the stream."""
    root = work_dir(spark, "change-stats")
    for query in stream.run_change_stats(spark, _stream_of(spark, tables), root, os.path.join(root, "_stream")):
        query.awaitTermination()
    return stream.read_change_stats(spark, root)


def taxon_values(spark: SparkSession, tables: str) -> DataFrame:
    """Facet values of every scored accepted taxon."""
    return vals.taxon_values(scan_checklists(spark, tables))


def single_taxon_values(spark: SparkSession, tables: str) -> DataFrame:
    """Facet values of taxa asked for by ID: here those of every 50th current document."""
    cl = scan_checklists(spark, tables)
    numbered = with_global_seq(cl.docs.select("id", F.col("name_id_s").alias("name_id")), [F.col("id").asc()])
    return vals.single_taxon_values(cl, numbered.where("seq % 50 = 0").select("name_id"))


def taxon_values_index(spark: SparkSession, tables: str) -> DataFrame:
    """Bring an index up to date from the change stream, then push the taxa's facet values into it."""
    root = work_dir(spark, "portal-index")
    stream.run_index_sync(spark, _stream_of(spark, tables), root, os.path.join(root, "_stream")).awaitTermination()
    return stream.push_taxa(vals.taxon_value_documents(scan_checklists(spark, tables)), root, sync.DEFAULT_AS_OF)
