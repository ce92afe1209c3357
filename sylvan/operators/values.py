"""Facet values per taxon, for the portal's taxon documents.

Our rule: a taxon carries every facet value listed by a source that scored its
accepted name or one of its synonyms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.checklist import ACCEPTED, SYNONYM, doc_lineage, resolve_ids, source_targets
from sylvan.plans.numbering import with_global_seq
from sylvan.plans.storage import materialize, materialize_observed
from sylvan.sources.name_docs import Checklists

VALUE_TYPE = "array<struct<facet_value_id:bigint,source_id:bigint>>"


def _taxa_of(cl: Checklists, resolved: DataFrame) -> DataFrame:
    """Map resolved documents to their accepted document: ``(..., taxon_doc)``."""
    docs = cl.docs.select(F.col("id").alias("_doc"), "role_s", "accepted_id_s")
    return (
        resolved.join(docs, F.col("doc_id") == F.col("_doc"))
        .filter(F.col("role_s").isin(ACCEPTED, SYNONYM))
        .withColumn(
            "taxon_doc", F.when(F.col("role_s") == SYNONYM, F.col("accepted_id_s")).otherwise(F.col("doc_id"))
        )
        .drop("_doc", "role_s", "accepted_id_s")
    )


def _source_values(cl: Checklists) -> DataFrame:
    """``(source_id, facet_value_id)`` for every facet value a source lists."""
    return cl.sources.select(F.col("id").alias("source_id"), F.explode("facet_values").alias("fv")).select(
        "source_id", F.col("fv.id").alias("facet_value_id")
    )


def taxon_values(cl: Checklists, scored: DataFrame | None = None) -> DataFrame:
    """``(taxon_id, values)`` for every accepted document with a resolved score.

    ``taxon_id`` is the accepted name's catalogue ID; ``values`` holds the
    distinct ``(facet_value_id, source_id)`` pairs, sorted. ``scored`` may
    restrict the taxa (``taxon_doc`` column).
    """
    per_taxon = _taxa_of(cl, source_targets(cl)).select("taxon_doc", "source_id").distinct()
    if scored is not None:
        per_taxon = per_taxon.join(scored.select("taxon_doc").distinct(), "taxon_doc", "left_semi")
    accepted = cl.docs.filter(F.col("role_s") == ACCEPTED).select(
        F.col("id").alias("taxon_doc"), F.col("name_id_s").alias("taxon_id")
    )
    pairs = per_taxon.join(accepted, "taxon_doc").join(_source_values(cl), "source_id", "left")
    value = F.when(
        F.col("facet_value_id").isNotNull(),
        F.struct(F.col("facet_value_id").cast("bigint").alias("facet_value_id"), F.col("source_id").cast("bigint").alias("source_id")),
    )
    return pairs.groupBy("taxon_id").agg(F.sort_array(F.collect_set(value)).cast(VALUE_TYPE).alias("values"))


def single_taxon_values(cl: Checklists, ids: DataFrame) -> DataFrame:
    """``taxon_values`` rows of the taxa named by the catalogue IDs in ``ids.name_id``.

    Each ID resolves like a listed ID; a synonym stands for its accepted name.
    """
    asked = resolve_ids(cl, ids.select(F.lit(0).cast("bigint").alias("source_id"), "name_id"))
    taxa = _taxa_of(cl, asked.filter(F.col("doc_id").isNotNull()))
    return taxon_values(cl, taxa)


def taxon_value_documents(cl: Checklists, page_size: int = 500) -> DataFrame:
    """A document with its facet values for every taxon, numbered into runs of ``page_size``: ``run, seq, taxon_id, body``."""
    numbered = with_global_seq(taxon_values(cl), [F.col("taxon_id").asc()])
    body = F.to_json(F.struct(F.col("taxon_id").alias("name"), F.col("values")))
    return numbered.select(F.floor((F.col("seq") - 1) / F.lit(page_size)).cast("bigint").alias("run"), "seq", "taxon_id", body.alias("body"))


def species_counts(cl: Checklists) -> DataFrame:
    """For every document above a species, how many species below it carry each facet value.

    A species carries the values of its own taxon and of the taxa below it.
    Columns ``taxon_id`` (the document), ``facet_value_id``, ``rank``, ``species``.

    Counts climb the tree one level at a time: a species has one parent, so a taxon's
    count is the sum over its children, and no species is copied to all taxa above it.
    """
    ranks = cl.docs.filter(F.col("role_s") == ACCEPTED).select("id", F.col("rank_s").alias("rank"))
    parent = F.get("ancestors", F.size("ancestors") - 1).alias("parent")
    nodes, seen = materialize_observed(
        doc_lineage(cl).select("id", parent, "depth").join(ranks, "id"), "taxa", {"deepest": F.max("depth")}
    )
    marked = _taxa_of(cl, source_targets(cl)).select(F.col("taxon_doc").alias("id"), "source_id").distinct()
    marked = marked.join(_source_values(cl), "source_id").select("id", F.col("facet_value_id").cast("bigint").alias("facet_value_id"))
    marked, _ = materialize(marked.distinct().join(nodes.select("id", "depth"), "id"), "taxon-marks")
    counts = climbed = None
    for depth in range(-1 if seen["deepest"] is None else seen["deepest"], -1, -1):
        # a value that a taxon has itself, or that one below it has, with the species below that carry it
        found = marked.where(F.col("depth") == depth).select("id", "facet_value_id", F.lit(0).cast("bigint").alias("species"))
        if climbed is not None:
            found = found.unionByName(climbed)
        found = found.groupBy("id", "facet_value_id").agg(F.sum("species").alias("species"))
        level, _ = materialize(found.join(nodes.where(F.col("depth") == depth).drop("depth"), "id"), "species-level")
        counts = level if counts is None else counts.unionByName(level)
        climbed = level.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id"), "facet_value_id").agg(
            F.sum(F.col("species") + F.coalesce(F.col("rank") == "species", F.lit(False)).cast("int")).alias("species")
        )
    columns = [F.col("id").alias("taxon_id"), "facet_value_id", "rank", "species"]
    if counts is None:
        return marked.join(ranks, "id").withColumn("species", F.lit(0).cast("bigint")).select(*columns)
    return counts.where("species > 0").select(*columns)
