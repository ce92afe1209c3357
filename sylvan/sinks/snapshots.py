"""Versioned snapshots with checked, one-step promotion.

A table lives under ``<root>/<table>/``. Each snapshot is written once to
``versions/<stamp>/`` and never changed, so earlier dated versions stay
readable. Promotion appends one small file to the ``_promotions`` log naming
the version; readers take the entry with the highest number. Appending one file is a single
commit, so readers see either the old or the new snapshot, never a mix, and a
failed check simply appends nothing. Several tables promoted together share one
log entry, so they change in one step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("promoted_at", T.TimestampNTZType()),
        T.StructField("entry", T.StringType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
        T.StructField("number", T.LongType()),
    ]
)


def _log_path(root: str, group: str) -> str:
    return f"{root.rstrip('/')}/{group}/_promotions"


def _version_path(root: str, table: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/{table}/versions/{stamp}"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _newest(spark: SparkSession, root: str, group: str) -> Row | None:
    """The last promotion of ``group``. Entries without a number are older than all others."""
    log = _log_path(root, group)
    if not _path_exists(spark, log):
        return None
    row = (
        spark.read.schema(_LOG_SCHEMA)
        .parquet(log)
        .orderBy(F.desc_nulls_last("number"), F.desc("promoted_at"), F.desc("entry"))
        .limit(1)
        .collect()
    )
    return row[0] if row else None


def current_entry(spark: SparkSession, root: str, group: str) -> dict[str, str] | None:
    """Table-to-version mapping of the newest promotion of ``group``, or None."""
    newest = _newest(spark, root, group)
    return dict(newest["tables"]) if newest else None


def read_published(spark: SparkSession, root: str, table: str, group: str | None = None) -> DataFrame | None:
    """The currently published snapshot of ``table``, or None before the first promotion."""
    entry = current_entry(spark, root, group or table)
    if entry is None or table not in entry:
        return None
    return spark.read.parquet(entry[table])


def stage(df: DataFrame, root: str, table: str, stamp: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a new dated version (never over an existing one) and read it back."""
    path = _version_path(root, table, stamp)
    if _path_exists(df.sparkSession, path):
        path = f"{path}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def promote(spark: SparkSession, root: str, group: str, stamp: str, versions: Mapping[str, str]) -> None:
    """Make ``versions`` (table name to version folder) current, all in one step."""
    newest = _newest(spark, root, group)
    number = (newest["number"] or 0) + 1 if newest else 1
    entry = spark.createDataFrame(
        [(dt.datetime.now(), uuid.uuid4().hex, stamp, dict(versions), number)], schema=_LOG_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(_log_path(root, group))


Check = Callable[[DataFrame, DataFrame | None], bool]


def publish_snapshot(
    df: DataFrame,
    root: str,
    table: str,
    stamp: str,
    checks: list[Check],
) -> bool:
    """Stage ``df`` as version ``stamp`` of ``table``, run ``checks``, promote if all pass.

    Each check receives the staged snapshot and the published one (None at
    first). Returns whether the new version was promoted; on failure the
    published snapshot is untouched and the staged version stays for study.
    """
    spark = df.sparkSession
    published = read_published(spark, root, table)
    staged, path = stage(df, root, table, stamp)
    if all(check(staged, published) for check in checks):
        promote(spark, root, table, stamp, {table: path})
        return True
    return False


def publish_together(
    frames: Mapping[str, DataFrame],
    root: str,
    group: str,
    stamp: str,
    check: Callable[[Mapping[str, DataFrame]], bool],
) -> bool:
    """Stage several tables and promote them together, or none of them."""
    staged, paths = {}, {}
    for name, df in frames.items():
        staged[name], paths[name] = stage(df, root, f"{group}/{name}", stamp)
    if not check(staged):
        return False
    spark = next(iter(frames.values())).sparkSession
    promote(spark, root, group, stamp, paths)
    return True


def bounds_check(lo: int, hi: int) -> Check:
    """Passes when the staged snapshot's row count lies within ``[lo, hi]``."""

    def check(staged: DataFrame, published: DataFrame | None) -> bool:
        return lo <= staged.count() <= hi

    return check


def not_shrunk_check() -> Check:
    """Passes when the staged snapshot has at least as many rows as the published one."""

    def check(staged: DataFrame, published: DataFrame | None) -> bool:
        return published is None or staged.count() >= published.count()

    return check
