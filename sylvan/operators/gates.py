"""Row-count gates and snapshot stamps that guard a publication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class SnapshotError(RuntimeError):
    """No usable snapshot: none is well formed, or the latest is not from the required day."""


def check_not_shrunk(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """``(new_rows, old_rows, ok)``: ``ok`` when the new snapshot has at least as many rows.

    An absent old snapshot counts as 0 rows. Both counts come from one pass
    over the two inputs stacked together.
    """
    tagged = new.select(F.lit(1).alias("_new"), F.lit(0).alias("_old"))
    if old is not None:
        tagged = tagged.unionByName(old.select(F.lit(0).alias("_new"), F.lit(1).alias("_old")))
    counts = tagged.agg(
        F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("new_rows"),
        F.coalesce(F.sum("_old"), F.lit(0)).cast("bigint").alias("old_rows"),
    )
    return counts.withColumn("ok", F.col("new_rows") >= F.col("old_rows"))


def check_row_bounds(df: DataFrame, bounds: Sequence[tuple[Column | int, Column | int]]) -> DataFrame:
    """``(lo, hi, rows, ok)`` for each inclusive bound pair, counting ``df`` once.

    A bound may be a column expression over ``rows`` (the count), so bounds
    relative to the count need no second job.
    """
    counted = df.agg(F.count(F.lit(1)).alias("rows"))

    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v)

    pairs = F.array(*[F.struct(as_col(lo).cast("bigint").alias("lo"), as_col(hi).cast("bigint").alias("hi")) for lo, hi in bounds])
    return counted.select(F.inline(pairs), "rows").select(
        "lo", "hi", "rows", F.col("rows").between(F.col("lo"), F.col("hi")).alias("ok")
    )


def well_formed_stamp(stamp: Column) -> Column:
    """True for ``yyyy-MM-dd`` stamps that name a real date."""
    return stamp.rlike(STAMP_PATTERN) & F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd")).isNotNull()


def latest_stamp(df: DataFrame, column: str = "snapshot") -> str | None:
    """The greatest well-formed stamp in ``column`` (one aggregate row reaches the driver)."""
    return df.filter(well_formed_stamp(F.col(column))).agg(F.max(column)).first()[0]


def latest_snapshot(
    df: DataFrame,
    as_of: dt.date | None = None,
    require_today: bool = False,
    column: str = "snapshot",
) -> DataFrame:
    """Rows of the greatest well-formed snapshot stamp, unchanged.

    Raises ``SnapshotError`` when no stamp is well formed, or when
    ``require_today`` is set and the latest stamp is not ``as_of``.
    """
    stamp = latest_stamp(df, column)
    if stamp is None:
        raise SnapshotError("no well-formed snapshot stamp")
    if require_today and (as_of is None or stamp != as_of.strftime("%Y-%m-%d")):
        raise SnapshotError(f"latest snapshot {stamp} is not from {as_of}")
    return df.filter(F.col(column) == stamp)


def two_latest_stamps(df: DataFrame, column: str = "snapshot") -> list[str]:
    """The two greatest well-formed stamps, greatest first."""
    stamps = (
        df.filter(well_formed_stamp(F.col(column)))
        .select(column)
        .distinct()
        .orderBy(F.col(column).desc())
        .limit(2)
        .collect()
    )
    return [r[0] for r in stamps]


def placement_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Names added, removed or moved between two family-placement snapshots.

    Families are compared with NULL equal to NULL. Repeated rows of a snapshot
    are copies and count once.
    """
    old = previous.select("name_id", F.col("family").alias("old_family")).distinct()
    new = current.select(F.col("name_id").alias("_nid"), F.col("family").alias("new_family")).distinct()
    both = old.join(new, F.col("name_id") == F.col("_nid"), "full")
    change = (
        F.when(F.col("name_id").isNull(), F.lit("added"))
        .when(F.col("_nid").isNull(), F.lit("removed"))
        .when(~F.col("old_family").eqNullSafe(F.col("new_family")), F.lit("moved"))
    )
    return both.select(
        F.coalesce("name_id", "_nid").alias("name_id"), "old_family", "new_family", change.alias("change")
    ).filter(F.col("change").isNotNull())


def import_checklist(current: DataFrame, incoming: DataFrame, max_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Replace the scored lists of sources that sent a new one; reject oversized lists.

    Returns ``(scores, rejected)``: the new scores table, in which each source
    with an incoming list of at most ``max_rows`` rows (repeats counted) has
    exactly its incoming rows and every other source keeps its rows; and
    ``(source_id, rows)`` of the rejected lists.
    """
    sizes = incoming.groupBy("source_id").agg(F.count(F.lit(1)).alias("rows"))
    accepted = sizes.filter(F.col("rows") <= max_rows).select("source_id")
    rejected = sizes.filter(F.col("rows") > max_rows)
    kept = current.join(accepted, "source_id", "left_anti")
    fresh = incoming.join(accepted, "source_id", "left_semi")
    return kept.unionByName(fresh.select(*current.columns)), rejected
