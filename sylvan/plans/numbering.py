"""Global row numbering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key and sorted inside each
partition; the result is written once, as Parquet, so that the partition boundaries
stay fixed, each partition is counted, and every row's number is its partition's
offset plus its place inside the partition. Only one count per partition
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.plans.storage import materialize

_PART = "__part"
_POS = "__pos"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_seq(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "seq",
    partitions: int | None = None,
    keep_part: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows from 1 in ``order``, which must be a total order.

    ``keep`` names the columns of the result; the others only serve the order and
    are not written. Writers that need the order sort by ``name``.
    """
    n = _partitions(df, partitions)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    if keep is not None:
        ordered = ordered.select(*keep, _PART, _POS)
    ordered, _ = materialize(ordered, "numbered")
    counts = dict(
        (r[0], r[1]) for r in ordered.groupBy(_PART).count().collect()
    )
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0)
    offset_col = (
        F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
        if offsets
        else F.lit(0).cast("long")
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = ordered.withColumn(name, offset_col + local + F.lit(1)).drop(_POS)
    return numbered if keep_part else numbered.drop(_PART)


def with_seq_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Number rows from 1 inside each group of ``keys``, in ``order``.

    Rows are numbered globally in ``(keys, order)`` and each group's first
    number is subtracted, so a hot group is spread over many tasks instead of
    sorted in one. The per-group minimum has one row per group. ``keep`` is as in
    ``with_global_seq`` and holds ``keys``.
    """
    tmp = "__global_seq"
    numbered = with_global_seq(df, [F.col(k).asc_nulls_first() for k in keys] + list(order), tmp, keep_part=True, keep=keep)
    # joined by group and partition, so that a large group stays spread out; written first, so that Spark knows how few they are
    firsts, _ = materialize(
        numbered.groupBy(*keys)
        .agg(F.min(tmp).alias("__first"), F.collect_set(_PART).alias("__parts"))
        .select(*keys, "__first", F.explode("__parts").alias(_PART)),
        "firsts",
    )
    return (
        numbered.join(firsts, [*keys, _PART])
        .withColumn(name, F.col(tmp) - F.col("__first") + F.lit(1))
        .drop(tmp, "__first", _PART)
    )
