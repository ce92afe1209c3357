"""Change-feed publishing jobs over the backbone under ``tables``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import hierarchy as h
from sylvan.operators.lookups import DEFAULT_BASE_URL
from sylvan.plans.storage import work_dir
from sylvan.sinks import atom
from sylvan.sinks.site import current_files
from sylvan.sources.tables import scan_backbone

FEED_BASE_URL = DEFAULT_BASE_URL


def publish_change_feeds(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Daily feed run: publish changed feeds, missing empty ones and the catalogue page under ``folder``.

    Returns the feed catalogue as it was before the empty feeds were created.
    """
    bb = scan_backbone(spark, tables)
    return atom.publish_feeds(h.change_feed(bb), h.order_family_index(bb), folder, h.DEFAULT_AS_OF, FEED_BASE_URL)


def change_feed_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the feeds into a new folder and read every entry back."""
    folder = work_dir(spark, "feeds")
    publish_change_feeds(spark, tables, folder)
    return atom.read_feed_entries(spark, folder)


def write_atom_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Render the change feed as Atom files and list them: ``file``, its entries and its bytes."""
    folder = work_dir(spark, "atom")
    publish_change_feeds(spark, tables, folder)
    return current_files(spark, folder).where(F.col("file").endswith(".xml")).select("file", "rows", "bytes")


def feed_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The feed catalogue against the feeds that one publication run wrote."""
    return publish_change_feeds(spark, tables, work_dir(spark, "feeds"))
