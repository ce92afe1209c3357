"""Delimited files with fixed names, and descriptions of published files.

Rows are sorted, formatted and compressed in parallel and joined into one file
with a fixed name (see ``named``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.sinks.named import write_named
from sylvan.sources.quoted import quoted_records

# Options that make Spark's CSV writer round-trip with a standard reader:
# quotes doubled, no trimming, NULL as an empty field, '\n' line ends.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


# On reading, an unquoted empty field (written for NULL) comes back as this
# marker and so as NULL, while a quoted empty field stays an empty string.
READ_NULL = "\u0000"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def modified_time(spark: SparkSession, path: str) -> dt.datetime:
    fs, p = _fs(spark, path)
    return dt.datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, dt.datetime]]:
    """``(name, is_dir, modified)`` of the entries of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        (s.getPath().getName(), bool(s.isDirectory()), dt.datetime.fromtimestamp(s.getModificationTime() / 1000))
        for s in fs.listStatus(p)
    ]


def write_header(spark: SparkSession, dest: str, columns: Sequence[str], sep: str = ",") -> None:
    """Write a delimited file that has a header line and no rows."""
    fs, p = _fs(spark, dest)
    stream = fs.create(p)
    stream.write(bytearray((sep.join(columns) + "\n").encode()))
    stream.close()


def move_single_part(spark: SparkSession, folder: str, dest: str) -> None:
    """Rename the one data file Spark wrote under ``folder`` to ``dest`` and drop ``folder``."""
    fs, p = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    _, d = _fs(spark, dest)
    fs.mkdirs(d.getParent())
    # replaces an earlier file of that name in one step
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    context.rename(parts[0], fs.makeQualified(d), overwrite)
    fs.delete(p, True)


def delimited_lines(df: DataFrame, sep: str = ",") -> tuple[Column, str]:
    """Each row of ``df`` as a delimited line, and the header line."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding", "lineSep")}
    return F.to_csv(F.struct(*(F.col(f"`{c}`") for c in df.columns)), options | {"emptyValue": '""', "sep": sep}), sep.join(df.columns)


def write_delimited(
    df: DataFrame,
    dest: str,
    sep: str = ",",
    compression: str | None = None,
    order: Sequence[Column] | None = None,
    columns: Sequence[str] | None = None,
) -> int:
    """Write ``df`` as one delimited file ``dest`` with a header; return its row count.

    ``order`` sorts the rows first (distributed, by range partitioning); without
    it the frame's own partition order is kept. ``columns`` names those to write, all
    by default. Rows are formatted and compressed in parallel. A gzip file's name must
    end in ``.gz``.
    """
    if (compression == "gzip") != dest.endswith(".gz"):
        raise ValueError(f"{dest} does not fit the compression {compression}")
    folder, name = dest.rsplit("/", 1)
    value, header = delimited_lines(df.select(*columns) if columns else df, sep)
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    frame = df.sparkSession.createDataFrame([(name, header, None)], "file string, head string, foot string")
    written = write_named(df.select(F.lit(name).alias("file"), value.alias("value")), folder, frames=frame)
    return written.first()["rows"]


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", line_col: str | None = "seq"
) -> DataFrame:
    """Read a file written by ``write_delimited`` with the same dialect.

    With ``line_col`` the rows are numbered from 1 in that column, in file order.
    Plain files are read by many tasks; a gzip file (``.gz``) can only be read by one.
    """
    if not path.endswith(".gz"):
        fields = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        dialect = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding", "lineSep")}
        row = F.from_csv("text", fields, dialect | {"nullValue": READ_NULL, "sep": sep, "mode": "FAILFAST"})
        rows = quoted_records(spark, path).where("record > 1").select((F.col("record") - 1).alias("_line"), row.alias("_row"))
        return rows.select(*([F.col("_line").alias(line_col)] if line_col else []), "_row.*")
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL)
        .option("sep", sep)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    if line_col is None:
        return df
    return df.select((F.monotonically_increasing_id() + 1).alias(line_col), "*")


def human_size(size: int) -> str:
    """MiB to two places, rounding half to even, with the suffix ``M``."""
    from decimal import ROUND_HALF_EVEN, Decimal

    mib = (Decimal(size) / Decimal(1048576)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    return f"{mib}M"


MANIFEST_SCHEMA = "filename string, created timestamp_ntz, title string, description string, size_bytes bigint, size_human string"


def manifest_entry(
    spark: SparkSession, path: str, title: str, what: str, rows: int, as_of: dt.datetime
) -> tuple:
    """One manifest row for a published file: the description states the row count."""
    size = file_size(spark, path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    description = f"{what} {rows:,} rows. Generated {as_of:%Y-%m-%d}."
    return (name, as_of, title, description, size, human_size(size))


def write_manifest(spark: SparkSession, entries: list[tuple], folder: str) -> DataFrame:
    """Write the manifest rows as JSON beside the files and return them."""
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    staging = f"{folder.rstrip('/')}/manifest.json._staging-{uuid.uuid4().hex}"
    manifest.coalesce(1).write.json(staging)
    move_single_part(spark, staging, f"{folder.rstrip('/')}/manifest.json")
    return manifest
