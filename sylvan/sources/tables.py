"""Reading the catalogue's tables.

Every table is a Parquet dataset named after the table inside one folder. Reads
are lazy: Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

BACKBONE_TABLES = (
    "name_records",
    "name_identifiers",
    "taxon_placements",
    "taxon_nodes",
    "editors",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Backbone:
    """The five relational tables of the classification backbone.

    ``derived`` memoises tables built from them (such as the lineage), so that
    jobs combining several operators build each one once.
    """

    names: DataFrame
    identifiers: DataFrame
    placements: DataFrame
    nodes: DataFrame
    editors: DataFrame
    derived: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.names.sparkSession


class Scans:
    """Keeps what jobs of a session have read and derived while the files stay the same."""

    def __init__(self):
        self._kept: dict[tuple, tuple] = {}

    def get(self, spark: SparkSession, root: str, tables: Sequence[str], load: Callable[[], object], *more):
        """The value made by ``load`` for these tables; made anew when one of their files has changed."""
        key = (id(spark), root.rstrip("/"), *more)
        state = _file_state(spark, root, tables)
        if key not in self._kept or self._kept[key][0] != state:
            self._kept[key] = (state, load())
        return self._kept[key][1]

    def forget(self) -> None:
        """Have the next jobs read and derive everything again."""
        self._kept.clear()


SCANS = Scans()


def _file_state(spark: SparkSession, root: str, tables: Sequence[str]) -> tuple:
    """Name, size and time of every file of the tables."""
    out = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            out += [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in files.listStatus(path)]
    return tuple(out)


def scan_backbone(spark: SparkSession, root: str) -> Backbone:
    """Load the backbone tables stored under ``root``.

    Jobs of a session share one ``Backbone``, and so the tables derived from it
    such as the lineage, until a file of the five tables changes.
    """
    load = lambda: Backbone(*(read_table(spark, root, t) for t in BACKBONE_TABLES))
    return SCANS.get(spark, root, BACKBONE_TABLES, load)


def scan_backbone_jdbc(
    spark: SparkSession,
    url: str,
    tables: dict[str, str] | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> Backbone:
    """Load the backbone straight from a relational database.

    Each table is read in ``partitions`` parallel range queries over its
    ``id`` column; the bounds come from one ``min``/``max`` query per table.
    ``tables`` maps our table names to the database's, for example
    ``{"name_records": "names", "taxon_placements": "taxon_names"}``.
    """
    tables = tables or {}
    props = dict(properties or {})
    key = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier("id")

    def load(name: str) -> DataFrame:
        source = tables.get(name, name)
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) b", properties=props
        ).first()
        if bounds is None or bounds[0] is None:
            return spark.read.jdbc(url, source, properties=props)
        return spark.read.jdbc(
            url,
            source,
            column="id",
            lowerBound=int(bounds[0]),
            upperBound=int(bounds[1]) + 1,
            numPartitions=partitions,
            properties=props,
        )

    return Backbone(*(load(t) for t in BACKBONE_TABLES))
