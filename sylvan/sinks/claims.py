"""Claims on pieces of work, and their outcomes, shared by all runs that use one folder."""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def claim(spark: SparkSession, folder: str, name: str) -> bool:
    """Claim ``name`` for this run; False if any run has claimed it before.

    The claim is a file that is created only if it does not exist, in one step. The
    folder's file system must support that, as HDFS and local disks do.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_claims/{name}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        system.create(path, False).close()
    except Py4JJavaError:
        if system.exists(path):
            return False
        raise
    return True


def record(outcomes: DataFrame, folder: str) -> None:
    """Append outcomes to the log; later ones replace earlier ones with the same key."""
    stamped = outcomes.withColumns({"_at": F.lit(time.time_ns()), "_entry": F.lit(uuid.uuid4().hex)})
    stamped.write.mode("append").parquet(f"{folder.rstrip('/')}/_outcomes")


def latest(spark: SparkSession, folder: str, key: str, schema: str) -> DataFrame:
    """The last outcome of every key, in the columns of ``schema``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_outcomes")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, _at bigint, _entry string").parquet(f"{folder.rstrip('/')}/_outcomes")
    columns = [c for c in log.columns if not c.startswith("_")]
    last = log.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct("_at", "_entry")).alias("row"))
    return last.select("row.*")
