"""Structured Streaming jobs over the portal's change stream.

The change stream is a folder of Parquet files of ``(kind, id, modified, seq,
body)`` rows. ``run_index_sync`` keeps the index table current (the greatest
``(modified, seq)`` per document wins). The index is a base table and the changes
since then; a batch is written once, held back, and released kind by kind. A log
says which files count, so each release is one step, and what was held when a run
stopped is released by the next one. Progress is tracked in the query's checkpoint,
and a batch replayed after a failure changes nothing.
``run_change_stats`` maintains per-kind counts of distinct changes and
documents with streaming deduplication.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sylvan.operators.sync import COLUMNS, RELEASE_ORDER, latest
from sylvan.plans.storage import materialize
from sylvan.sinks import snapshots as snap
from sylvan.sinks.files import list_dir

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

INDEX = "index"
#: Parts of the index beside its base before they are merged.
MERGE_AFTER = 40


def change_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """The change files under ``folder`` whose names match ``pattern``, as a stream.

    With ``recursive`` the files are looked up in subfolders too (for example
    the part files of Spark-written change batches).
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _state(spark: SparkSession, index_root: str) -> dict[str, str]:
    """Folders of the index: its ``base``, and ``delta/...`` and ``held/...`` by group and batch."""
    return snap.current_entry(spark, index_root, INDEX) or {}


def hold_batch(batch: DataFrame, batch_id: int | str, index_root: str) -> None:
    """Write the latest row per document of one batch beside the index, where readers do not see it yet.

    A batch that was held before and comes again replaces its rows; what has been
    released stays, as the same rows change nothing.
    """
    spark = batch.sparkSession
    group = F.coalesce(F.create_map(*[F.lit(x) for kv in RELEASE_ORDER.items() for x in kv])[F.col("kind")], F.lit(len(RELEASE_ORDER)))
    path = f"{index_root.rstrip('/')}/{INDEX}/changes/{batch_id}-{uuid.uuid4().hex[:8]}"
    latest(batch.select(*COLUMNS)).withColumn("group", group).write.partitionBy("group").parquet(path)
    groups = [name for name, is_folder, _ in list_dir(spark, path) if is_folder and name.startswith("group=")]
    state = _state(spark, index_root)
    new = {f"held/{name[6:]}/{batch_id}": f"{path}/{name}" for name in groups if f"delta/{name[6:]}/{batch_id}" not in state}
    if new:
        snap.promote(spark, index_root, INDEX, f"held-{batch_id}", state | new)


def release_next(spark: SparkSession, index_root: str) -> int | None:
    """Let the held changes of the first group in dependency order into the index; return the group, or None.

    Their files become part of the index in one step and are not written again.
    """
    state = _state(spark, index_root)
    groups = [int(name.split("/")[1]) for name in state if name.startswith("held/")]
    if not groups:
        return None
    first = min(groups)
    moved = {name.replace("held/", "delta/", 1) if name.startswith(f"held/{first}/") else name: path for name, path in state.items()}
    snap.promote(spark, index_root, INDEX, f"group-{first}", moved)
    return first


def merge_index(spark: SparkSession, index_root: str) -> None:
    """Write the index as one new base, spread by document, in place of the old base and its deltas."""
    index = read_index(spark, index_root)
    if index is None:
        return
    held = {name: path for name, path in _state(spark, index_root).items() if name.startswith("held/")}
    _, base = snap.stage(index.repartition("kind", "id"), index_root, INDEX, "base")
    snap.promote(spark, index_root, INDEX, "base", held | {"base": base})


def upsert_batch(batch: DataFrame, batch_id: int | str, index_root: str) -> None:
    """Bring one batch into the index, kind by kind in dependency order.

    Facets come first, then sources, scores, snippets and taxa, so readers never
    see a document before those it refers to. A batch costs what it holds; after
    ``MERGE_AFTER`` parts the index is merged once.
    """
    spark = batch.sparkSession
    hold_batch(batch, batch_id, index_root)
    while release_next(spark, index_root) is not None:
        pass
    if sum(name.startswith("delta/") for name in _state(spark, index_root)) > MERGE_AFTER:
        merge_index(spark, index_root)


def run_index_sync(
    spark: SparkSession,
    changes: DataFrame,
    index_root: str,
    checkpoint: str,
) -> StreamingQuery:
    """Process every change available now into the index at ``index_root`` and stop.

    Call again with the same ``checkpoint`` to resume from where the last run
    stopped.
    """
    return (
        changes.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, index_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_index(spark: SparkSession, index_root: str) -> DataFrame | None:
    """The current index table, or None before anything was released."""
    folders = [path for name, path in _state(spark, index_root).items() if not name.startswith("held/")]
    return latest(spark.read.schema(CHANGE_SCHEMA).parquet(*folders)) if folders else None


def push_taxa(documents: DataFrame, index_root: str, as_of: dt.datetime) -> DataFrame:
    """Bring taxon documents (``taxon_id``, ``body`` and others) into the index, after all other kinds.

    Only documents whose text differs from the stored one are written, so a push
    that was stopped goes on where it ended. Returns those, with ``released`` true.
    """
    spark = documents.sparkSession
    while release_next(spark, index_root) is not None:
        pass
    index = read_index(spark, index_root)
    stored = (index if index is not None else spark.createDataFrame([], CHANGE_SCHEMA)).where("kind = 'taxon'")
    stored = stored.select(F.col("id").alias("taxon_id"), F.col("modified").alias("_modified"), F.col("seq").alias("_seq"), F.col("body").alias("_body"))
    changed = documents.join(stored, "taxon_id", "left").where(~F.col("body").eqNullSafe(F.col("_body")))
    changed, rows = materialize(changed.drop("_body"), "changed-taxa")
    if rows:
        now = F.lit(as_of).cast("timestamp_ntz")
        upsert_batch(changed.select(
            F.lit("taxon").alias("kind"), F.col("taxon_id").alias("id"), F.greatest(now, "_modified").alias("modified"),
            (F.coalesce("_seq", F.lit(0)) + 1).alias("seq"), "body",
        ), f"taxa-{uuid.uuid4().hex[:8]}", index_root)
    return changed.drop("_modified", "_seq").withColumn("released", F.lit(True))


def _write_complete(result_root: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _, path = snap.stage(batch.coalesce(1), result_root, name, f"batch-{batch_id:012d}")
        snap.promote(batch.sparkSession, result_root, name, f"batch-{batch_id:012d}", {name: path})

    return write


def run_change_stats(
    spark: SparkSession,
    changes: DataFrame,
    result_root: str,
    checkpoint: str,
) -> list[StreamingQuery]:
    """Start the per-kind statistics queries; each stops when the available input is done.

    One query drops repeated ``seq`` values and keeps, per kind, the number of
    distinct changes and the newest time; the other drops repeated
    ``(kind, id)`` pairs and counts distinct documents. No watermark is used,
    so late rows count; deduplication state lives in the state store.
    """
    per_change = (
        changes.dropDuplicates(["seq"])
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("changes"), F.max("modified").alias("latest"))
    )
    per_doc = changes.dropDuplicates(["kind", "id"]).groupBy("kind").agg(F.count(F.lit(1)).alias("docs"))
    queries = []
    for name, df in (("changes", per_change), ("docs", per_doc)):
        queries.append(
            df.writeStream.outputMode("complete")
            .foreachBatch(_write_complete(result_root, name))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def read_change_stats(spark: SparkSession, result_root: str) -> DataFrame:
    """``(kind, changes, docs, latest)`` as last written by ``run_change_stats``."""
    changes = snap.read_published(spark, result_root, "changes")
    docs = snap.read_published(spark, result_root, "docs")
    if changes is None or docs is None:
        return spark.createDataFrame([], "kind string, changes bigint, docs bigint, latest timestamp_ntz")
    return changes.join(docs, "kind", "full").select(
        "kind",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs"),
        "latest",
    )
