"""The checklist export queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.plans.numbering import with_global_seq


def pending_exports(requests: DataFrame, sources: DataFrame, limit: int | None = None) -> DataFrame:
    """Requests still pending (``status < 1``) for known sources, oldest first.

    All pending requests are served in one run; ``limit`` keeps only the
    oldest ones.
    """
    names = sources.select(F.col("id").alias("_sid"), F.col("name").alias("source_name"))
    pending = requests.filter(F.col("status") < 1).join(names, F.col("source_id") == F.col("_sid"))
    pending = pending.select(
        F.col("id").alias("request_id"), "source_id", "source_name", "export_format", "include_synonyms", "created"
    )
    numbered = with_global_seq(pending, [F.col("created").asc(), F.col("request_id").asc()])
    if limit is not None:
        numbered = numbered.filter(F.col("seq") <= limit)
    return numbered.select("seq", "request_id", "source_id", "source_name", "export_format", "include_synonyms")
