"""Jobs that compare the catalogue with itself, the registry and written lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import reconciliation as rec
from sylvan.operators.values import species_counts
from sylvan.sources.name_docs import scan_checklists, scan_name_docs
from sylvan.sources.tables import read_table


def basionym_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Names that share a type specimen but are placed on different taxa."""
    return rec.basionym_conflicts(read_table(spark, tables, "name_records"), read_table(spark, tables, "taxon_placements"))


def registry_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Registry records without a link, dead links, and linked names that differ."""
    return rec.registry_reconciliation(*(read_table(spark, tables, t) for t in ("registry_records", "name_identifiers", "name_records")))


def match_name_list(spark: SparkSession, tables: str) -> DataFrame:
    """The registry's names and authors, as written, matched to the current name documents."""
    registry = read_table(spark, tables, "registry_records")
    wanted = registry.select(F.col("taxon_scientific_name_s_lower").alias("name"), F.col("authors_t").alias("authors"))
    return rec.match_name_list(wanted, scan_name_docs(spark, tables))


def facet_species_counts(spark: SparkSession, tables: str) -> DataFrame:
    """For every higher taxon and facet value, how many species below it carry the value."""
    return species_counts(scan_checklists(spark, tables))
