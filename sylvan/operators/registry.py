"""The registry's daily dump: reading and cleaning.

The dump is pipe-delimited, quoted, with a header and 93 text columns bound by
position. Cleaning keeps every column as text except three: the publication
year becomes an integer only when it is all digits (``1753?``, ``-5``,
`` 1999`` and ``[1820]`` become NULL), and both timestamps are cut at the first
``+`` and read without any zone conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR = "publication_year_i"
TIMESTAMPS = ("date_created_date", "date_last_modified_date")


_DIALECT = {
    "sep": "|", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
}


def normalize_registry(raw: DataFrame) -> DataFrame:
    """Typed registry rows: integer year (digits only) and zone-less timestamps."""
    out = raw.withColumn(
        YEAR, F.when(F.col(YEAR).rlike("^[0-9]+$"), F.col(YEAR).try_cast("int"))
    )
    for c in TIMESTAMPS:
        cut = F.substring_index(F.col(c), "+", 1)
        out = out.withColumn(c, F.when(cut.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"), cut.try_cast("timestamp_ntz")))
    return out
