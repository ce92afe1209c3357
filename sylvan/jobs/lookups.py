"""Lookup and name-list jobs: each reads the backbone under ``tables``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.operators import lookups as lk
from sylvan.operators.preorder import tree_preorder as _tree_preorder
from sylvan.sources.tables import scan_backbone


def external_id_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Registry-to-catalogue ID pairs of names that are not deprecated."""
    return lk.external_id_lookup(scan_backbone(spark, tables))


def retired_id_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Retired catalogue IDs mapped to the current ones."""
    return lk.retired_id_lookup(scan_backbone(spark, tables))


def deprecated_names(spark: SparkSession, tables: str) -> DataFrame:
    """Deprecated names with their current IDs."""
    return lk.deprecated_names(scan_backbone(spark, tables))


def accepted_at_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted family names with their current IDs."""
    return lk.accepted_at_rank(scan_backbone(spark, tables), "family")


def placed_names(spark: SparkSession, tables: str) -> DataFrame:
    """Every placed name with its IDs and taxon flags."""
    return lk.placed_names(scan_backbone(spark, tables))


def unplaced_names(spark: SparkSession, tables: str) -> DataFrame:
    """Names without placement that are not deprecated."""
    return lk.unplaced_names(scan_backbone(spark, tables))


def tree_preorder(spark: SparkSession, tables: str) -> DataFrame:
    """The classification flattened depth-first and numbered."""
    return _tree_preorder(scan_backbone(spark, tables))


def sitemap_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Sitemap URLs of all non-deprecated names, in pages of 45,000."""
    return lk.sitemap_pages(scan_backbone(spark, tables))
