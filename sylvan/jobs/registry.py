"""Gate, snapshot and placement jobs over the tables under ``tables``.

Publishing jobs write into a new folder of their own (see
``sylvan.plans.storage.work_dir``) and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import gates
from sylvan.operators.registry import normalize_registry
from sylvan.plans.storage import work_dir
from sylvan.sinks import snapshots as snap
from sylvan.sources.tables import BACKBONE_TABLES, read_table

# Name-count bounds that a restored backbone must meet.
BACKBONE_MIN_NAMES = 1_600_000
BACKBONE_MAX_NAMES = 2_000_000


def check_row_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """The name count against the production bounds, and against bounds just
    around the actual count (``[0, n]`` passes, ``[n+1, n+1]`` fails)."""
    rows = F.col("rows")
    return gates.check_row_bounds(
        read_table(spark, tables, "name_records"),
        [(BACKBONE_MIN_NAMES, BACKBONE_MAX_NAMES), (0, rows), (rows + 1, rows + 1)],
    )


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Family placements of the latest well-formed snapshot, required to be from 2025-06-30."""
    return gates.latest_snapshot(
        read_table(spark, tables, "family_placements"), as_of=dt.date(2025, 6, 30), require_today=True
    )


def placement_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Names added, removed or moved between the two latest placement snapshots."""
    placements = read_table(spark, tables, "family_placements")
    stamps = gates.two_latest_stamps(placements)
    if len(stamps) < 2:
        raise gates.SnapshotError("need two well-formed placement snapshots")
    current, previous = (placements.filter(F.col("snapshot") == s) for s in stamps)
    return gates.placement_drift(previous, current)


def publish_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the name table as a checked snapshot into a new folder and read it back.

    The checks are that the staged copy has as many rows as the table, and no
    fewer than the published version.
    """
    root = work_dir(spark, "published")
    names = read_table(spark, tables, "name_records")
    rows = names.count()
    snap.publish_snapshot(
        names, root, "name_records", dt.date.today().isoformat(),
        [snap.bounds_check(rows, rows), snap.not_shrunk_check()],
    )
    published = snap.read_published(spark, root, "name_records")
    return published if published is not None else names.limit(0)


def restore_backbone(
    spark: SparkSession,
    snapshots: dict[str, str],
    root: str,
    lo: int = BACKBONE_MIN_NAMES,
    hi: int = BACKBONE_MAX_NAMES,
) -> DataFrame:
    """Publish the five backbone tables of the latest well-formed dated dump together.

    ``snapshots`` maps dump stamps to folders holding the five tables. The
    name count must lie within ``[lo, hi]``; otherwise nothing is published
    and the previous snapshot stays. Returns ``(table_name, rows, published)``.
    """
    stamps = sorted(s for s in snapshots if _well_formed(s))
    if not stamps:
        raise gates.SnapshotError("no well-formed backbone dump stamp")
    stamp = stamps[-1]
    frames = {t: read_table(spark, snapshots[stamp], t) for t in BACKBONE_TABLES}
    counts: dict[str, int] = {}

    def check(staged) -> bool:
        for name, df in staged.items():
            counts[name] = df.count()
        return lo <= counts["name_records"] <= hi

    ok = snap.publish_together(frames, root, "backbone", stamp, check)
    return spark.createDataFrame(
        [(t, counts[t], ok) for t in BACKBONE_TABLES], "table_name string, rows bigint, published boolean"
    )


def _well_formed(stamp: str) -> bool:
    try:
        return len(stamp) == 10 and dt.date.fromisoformat(stamp).isoformat() == stamp
    except ValueError:
        return False


def backbone_snapshot_restore(spark: SparkSession, tables: str) -> DataFrame:
    """Restore the backbone under ``tables`` as the dump of 2025-06-30 with the production bounds."""
    return restore_backbone(spark, {"2025-06-30": tables}, work_dir(spark, "backbone"))


def ingest_registry(raw: DataFrame, root: str, stamp: str) -> bool:
    """Clean registry rows and publish them under ``root`` as snapshot ``stamp``; returns whether they were.

    A snapshot that is empty, or has fewer rows than the published one, leaves that in place.
    """
    return snap.publish_snapshot(normalize_registry(raw), root, "registry", stamp, [snap.bounds_check(1, 2**62), snap.not_shrunk_check()])


def registry_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the registry table, publish it as a checked snapshot into a new folder and read it back."""
    root = work_dir(spark, "registry")
    rows = read_table(spark, tables, "registry_records")
    ingest_registry(rows, root, dt.date.today().isoformat())
    published = snap.read_published(spark, root, "registry")
    return published if published is not None else normalize_registry(rows).limit(0)
