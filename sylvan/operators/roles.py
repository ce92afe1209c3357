"""Roles and current IDs of names.

A name is *accepted* when its placement row is the one a taxon node points at,
a *synonym* when it is placed otherwise, and *unplaced* when it has no placement.
Its *current ID* is the ``local`` identifier that ``prescribed_id`` points at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.plans.storage import materialize
from sylvan.sources.tables import Backbone

ACCEPTED = "accepted"
SYNONYM = "synonym"
UNPLACED = "unplaced"
DEPRECATED = "deprecated"


def current_ids(bb: Backbone) -> DataFrame:
    """``(name_id, catalogue_id)`` for every name whose prescribed identifier is local.

    Built once per backbone and materialised: most jobs join it, some several
    times (own, parent and basionym IDs).
    """
    if "current_ids" not in bb.derived:
        local = bb.identifiers.filter(F.col("kind") == "local").select(
            F.col("id").alias("_ident"), F.col("value").alias("catalogue_id")
        )
        ids = bb.names.select(F.col("id").alias("name_id"), "prescribed_id").join(
            local, F.col("prescribed_id") == F.col("_ident")
        ).select("name_id", "catalogue_id")
        bb.derived["current_ids"], _ = materialize(ids, "current-ids")
    return bb.derived["current_ids"]


def placements_with_role(bb: Backbone) -> DataFrame:
    """Every placement with its role: ``(placement_id, taxon_id, name_id, role)``.

    Built once per backbone and materialised.
    """
    if "placements_with_role" not in bb.derived:
        accepted = bb.nodes.select(F.col("taxon_name_id").alias("_acc")).distinct()
        placed = bb.placements.join(accepted, F.col("id") == F.col("_acc"), "left").select(
            F.col("id").alias("placement_id"),
            "taxon_id",
            "name_id",
            F.when(F.col("_acc").isNotNull(), F.lit(ACCEPTED)).otherwise(F.lit(SYNONYM)).alias("role"),
        )
        bb.derived["placements_with_role"], _ = materialize(placed, "placements")
    return bb.derived["placements_with_role"]


def unplaced(bb: Backbone) -> DataFrame:
    """Names with no placement at all, every column of ``name_records``."""
    return bb.names.join(
        bb.placements.select(F.col("name_id").alias("_placed")),
        F.col("id") == F.col("_placed"),
        "left_anti",
    )


def node_names(bb: Backbone) -> DataFrame:
    """Each taxon node with the name it carries: ``(id, parent_id, name_id, name_alpha, name, rank)``."""
    acc = bb.placements.select(F.col("id").alias("_pl"), F.col("name_id"))
    names = bb.names.select(
        F.col("id").alias("name_id"), "name_alpha", "name", "rank"
    )
    return (
        bb.nodes.select("id", "parent_id", "taxon_name_id", "is_hybrid", "is_fossil")
        .join(acc, F.col("taxon_name_id") == F.col("_pl"), "left")
        .join(names, "name_id", "left")
        .select("id", "parent_id", "name_id", "name_alpha", "name", "rank", "is_hybrid", "is_fossil")
    )
