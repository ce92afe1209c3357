"""Per-family export jobs over the backbone under ``tables``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import families as fam
from sylvan.operators import gates
from sylvan.operators.hierarchy import placed_families
from sylvan.operators.lookups import placed_names, unplaced_names
from sylvan.operators.roles import current_ids
from sylvan.plans.storage import work_dir
from sylvan.sinks import files
from sylvan.sources.tables import Backbone, read_table, scan_backbone

FAMILY_KEY = "family_catalogue_id"
EXPORT_SCHEMA = (
    "seq bigint, catalogue_id string, role string, parent_catalogue_id string, basionym_catalogue_id string, "
    "rank_string string, name_string string, authors string, status string"
)
EXPORT_COLUMNS = [f.split(" ")[0] for f in EXPORT_SCHEMA.split(", ")]


def fresh_families(
    spark: SparkSession, folder: str, max_age: dt.timedelta, now: dt.datetime | None = None
) -> list[str]:
    """Families whose export under ``folder`` was written less than ``max_age`` ago."""
    now = now or dt.datetime.now()
    return [
        name.split("=", 1)[1]
        for name, is_dir, modified in files.list_dir(spark, folder)
        if is_dir and name.startswith(f"{FAMILY_KEY}=") and now - modified < max_age
    ]


def write_family_partitions(
    bb: Backbone, folder: str, max_age: dt.timedelta = dt.timedelta(hours=6), now: dt.datetime | None = None
) -> list[str]:
    """Write one CSV export per accepted family, skipping families written within ``max_age``.

    Only the written families' partitions are replaced (dynamic partition
    overwrite); returns the families skipped as fresh.
    """
    spark = bb.spark
    skip = fresh_families(spark, folder, max_age, now)
    rows = fam.family_rows(bb, EXPORT_COLUMNS[1:])
    if skip:
        rows = rows.filter(~F.col(FAMILY_KEY).isin(skip))
    (
        rows.select(FAMILY_KEY, *EXPORT_COLUMNS)
        .repartition(FAMILY_KEY)
        .sortWithinPartitions(FAMILY_KEY, "seq")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**files.CSV_OPTIONS)
        .option("emptyValue", '""')
        .partitionBy(FAMILY_KEY)
        .csv(folder)
    )
    return skip


def read_family_partitions(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.options(**files.CSV_OPTIONS).option("multiLine", "true").schema(EXPORT_SCHEMA).csv(folder)
    return df.select(
        F.regexp_extract(F.input_file_name(), FAMILY_KEY + r"=([^/]+)/", 1).alias(FAMILY_KEY), "seq", "catalogue_id"
    )


def family_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Write every family's export into a new folder and read the rows back."""
    folder = work_dir(spark, "families")
    write_family_partitions(scan_backbone(spark, tables), folder)
    return read_family_partitions(spark, folder)


def check_links(spark: SparkSession, tables: str) -> DataFrame:
    """Links of the whole name export that point outside it."""
    bb = scan_backbone(spark, tables)
    return fam.check_links(placed_names(bb, fam.LINK_COLUMNS).unionByName(unplaced_names(bb, fam.LINK_COLUMNS)))


def current_placements(bb: Backbone) -> DataFrame:
    """``(name_id, family)``: each placed name's current ID and family."""
    cids = current_ids(bb)
    return placed_families(bb).join(cids, "name_id").select(F.col("catalogue_id").alias("name_id"), "family")


def family_files_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the family exports, check their links and the drift against the last
    archived placement release; returns ``(item, count)`` figures of the run."""
    bb = scan_backbone(spark, tables)
    folder = work_dir(spark, "family-files")
    write_family_partitions(bb, f"{folder}/families")
    written = read_family_partitions(spark, f"{folder}/families")
    violations = fam.check_links(placed_names(bb, fam.LINK_COLUMNS).unionByName(unplaced_names(bb, fam.LINK_COLUMNS)))
    archived = read_table(spark, tables, "family_placements")
    drift = gates.placement_drift(gates.latest_snapshot(archived), current_placements(bb))
    counts = [
        written.select(F.lit("families").alias("item"), F.countDistinct(FAMILY_KEY).alias("count")),
        written.select(F.lit("rows").alias("item"), F.count(F.lit(1)).alias("count")),
        violations.select(F.lit("link_violations").alias("item"), F.count(F.lit(1)).alias("count")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    by_change = drift.groupBy(F.concat(F.lit("drift_"), F.col("change")).alias("item")).agg(F.count(F.lit(1)).alias("count"))
    return out.unionByName(by_change)
