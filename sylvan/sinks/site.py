"""A published folder of web files whose content changes in one step.

Every run writes a complete new version under ``<root>/site/versions/``. It holds
each file at its fixed address, so links between files work inside it. Files
that a run leaves alone are taken over from the version before. Promoting the
version appends one entry to a log; until then readers see the old version,
and afterwards none of its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.sinks import snapshots
from sylvan.sinks.named import write_named

_GROUP = "site"


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the version that is published now; None before the first one."""
    entry = snapshots.current_entry(spark, root, _GROUP)
    return entry["folder"] if entry else None


def current_files(spark: SparkSession, root: str) -> DataFrame:
    """The published files: ``file``, its address below the version's folder, ``rows``, ``bytes`` and ``path``."""
    entry = snapshots.current_entry(spark, root, _GROUP)
    if entry is None:
        return spark.createDataFrame([], "file string, rows long, bytes long, path string")
    return spark.read.parquet(entry["files"]).withColumn("path", F.concat(F.lit(entry["folder"] + "/"), "file"))


def publish_site(
    root: str, stamp: str, lines: DataFrame, order: Sequence[Column], frames: DataFrame, keep_others: bool = False
) -> str:
    """Publish the given files as version ``stamp`` and return its folder.

    ``lines``, ``order`` and ``frames`` are those of ``write_named``; every file needs
    a frame. ``keep_others`` takes over all published files that have none;
    without it they are gone.
    """
    spark = lines.sparkSession
    folder = f"{root.rstrip('/')}/{_GROUP}/versions/{stamp}-{uuid.uuid4().hex[:8]}"
    copies = current_files(spark, root).join(frames.select("file"), "file", "left_anti") if keep_others else None
    written = write_named(lines, folder, order, frames, copies)
    _, listing = snapshots.stage(written, root, f"{_GROUP}-files", stamp)
    snapshots.promote(spark, root, _GROUP, stamp, {"folder": folder, "files": listing})
    return folder
