"""Where jobs keep intermediate and published files.

Intermediate tables are written once into the folder the session names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh private folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one up in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sylvan-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) for checkpoints"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a publishing job.

    Taken from ``sylvan.work.dir`` when set, else placed beside the checkpoints.
    The folder does not exist yet; the first write creates it.
    """
    base = spark.conf.get("sylvan.work.dir", None) or checkpoint_dir(spark).rstrip("/")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a copy made in this run deleted when the application ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)


def delete_own(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the caller made in the same run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str = "stage") -> tuple[DataFrame, int]:
    """Write ``df`` once as Parquet beside the checkpoints and read it back.

    Returns the re-read frame, whose plan starts at the written files, and its
    row count, observed while writing so that no second job is needed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    _delete_at_exit(spark, path)
    return spark.read.parquet(path), int(obs.get["rows"])


def materialize_observed(df: DataFrame, name: str, metrics: dict) -> tuple[DataFrame, dict]:
    """Like ``materialize``, observing the named aggregate ``metrics`` while writing."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    obs = Observation(f"metrics_{uuid.uuid4().hex}")
    df.observe(obs, *[c.alias(k) for k, c in metrics.items()]).write.parquet(path)
    _delete_at_exit(spark, path)
    return spark.read.parquet(path), dict(obs.get)
