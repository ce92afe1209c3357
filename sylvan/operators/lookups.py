"""Identifier crosswalks and flat name lists published from the backbone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.roles import (
    ACCEPTED,
    DEPRECATED,
    UNPLACED,
    current_ids,
    placements_with_role,
    unplaced,
)
from sylvan.plans.numbering import with_global_seq
from sylvan.sources.tables import Backbone

# Registry identifiers are LSIDs of this form; the prefix names the registry.
REGISTRY_PREFIX = "urn:lsid:registry.example.org:names:"

# Base of the public name pages that sitemaps and exports link to.
DEFAULT_BASE_URL = "https://list.example.org/taxon"

NAME_COLUMNS = [
    "id", "prescribed_id", "preferred_registry_id", "basionym_id", "user_id", "name",
    "name_alpha", "genus", "species", "authors", "rank", "status", "year",
    "citation_micro", "change_log", "created", "modified",
]

NAME_ROW_COLUMNS = [
    "taxon_db_id", "catalogue_id", "role", "parent_catalogue_id", "basionym_catalogue_id",
    "registry_id", "rank_string", "name_string", *NAME_COLUMNS, "is_hybrid", "is_fossil",
]


def name_order(col: str, collation: str | None = None):
    """Ascending sort on a name, NULL first; binary unless a collation such as
    ``UNICODE_CI_AI`` (case- and accent-insensitive) is given."""
    c = F.col(col) if collation is None else F.collate(F.col(col), collation)
    return c.asc_nulls_first()


def _not_deprecated(status_col: str = "status"):
    """Status present and not ``deprecated`` (a NULL status is excluded too)."""
    return F.col(status_col).isNotNull() & (F.col(status_col) != DEPRECATED)


def _with_cid(df: DataFrame, bb: Backbone, key: str, out: str, how: str = "inner") -> DataFrame:
    cids = current_ids(bb).select(F.col("name_id").alias(f"_{out}_nid"), F.col("catalogue_id").alias(out))
    return df.join(cids, F.col(key) == F.col(f"_{out}_nid"), how).drop(f"_{out}_nid")


def external_id_lookup(bb: Backbone, prefix: str = REGISTRY_PREFIX) -> DataFrame:
    """Distinct (registry ID, current catalogue ID) pairs of names that are not deprecated.

    Only well-formed registry LSIDs (``<prefix><digits>-<digits>``) count. A
    registry ID carried by several names yields one row per name.
    """
    pattern = "^" + prefix.replace(".", "\\.") + r"[0-9]+-[0-9]+\z"
    reg = bb.identifiers.filter(
        (F.col("kind") == "registry") & F.col("value").rlike(pattern)
    ).select(F.col("name_id").alias("_rn"), F.col("value").alias("registry_id"))
    names = bb.names.filter(_not_deprecated()).select("id")
    names = _with_cid(names, bb, "id", "name_id")
    return names.join(reg, F.col("id") == F.col("_rn")).select("registry_id", "name_id").distinct()


def external_id_lookup_unique(bb: Backbone, prefix: str = REGISTRY_PREFIX) -> DataFrame:
    """One row per registry ID (the smallest catalogue ID wins), numbered by registry ID."""
    pairs = external_id_lookup(bb, prefix).groupBy("registry_id").agg(F.min("name_id").alias("name_id"))
    return with_global_seq(pairs, [F.col("registry_id").asc()]).select("seq", "registry_id", "name_id")


def retired_id_lookup(bb: Backbone, collation: str | None = None) -> DataFrame:
    """Every local ID of a name other than its prescribed one, mapped to the prescribed ID.

    Deprecated and NULL-status names are included; rows are numbered by name,
    then retired ID.
    """
    local = bb.identifiers.filter(F.col("kind") == "local")
    prescribed = local.select(F.col("id").alias("_pid"), F.col("value").alias("prescribed_id"))
    names = bb.names.select(
        F.col("id").alias("_nid"),
        F.col("prescribed_id").alias("_pres"),
        F.col("name_alpha").alias("name_canonical"),
        F.col("authors").alias("authors_string"),
        "rank",
        F.col("status").alias("nomenclatural_status"),
    ).join(prescribed, F.col("_pres") == F.col("_pid"))
    rows = local.join(names, F.col("name_id") == F.col("_nid")).filter(F.col("id") != F.col("_pid"))
    rows = rows.select(
        F.col("value").alias("deduplicated_id"),
        "prescribed_id", "name_canonical", "authors_string", "rank", "nomenclatural_status",
    )
    return with_global_seq(
        rows, [name_order("name_canonical", collation), F.col("deduplicated_id").asc()]
    ).select("seq", "deduplicated_id", "prescribed_id", "name_canonical", "authors_string",
             "rank", "nomenclatural_status")


def deprecated_names(bb: Backbone, collation: str | None = None) -> DataFrame:
    """Deprecated names with their current ID, numbered by name."""
    rows = _with_cid(bb.names.filter(F.col("status") == DEPRECATED), bb, "id", "catalogue_id").select(
        "catalogue_id",
        F.col("name_alpha").alias("name_canonical"),
        F.col("authors").alias("authors_string"),
        "rank",
        F.col("status").alias("nomenclatural_status"),
    )
    return with_global_seq(
        rows, [name_order("name_canonical", collation), F.col("catalogue_id").asc()]
    ).select("seq", "catalogue_id", "name_canonical", "authors_string", "rank", "nomenclatural_status")


def accepted_at_rank(bb: Backbone, rank: str = "family", collation: str | None = None) -> DataFrame:
    """Accepted names of one rank with their current IDs, numbered by name."""
    acc = placements_with_role(bb).filter(F.col("role") == ACCEPTED).select(F.col("name_id").alias("_acc"))
    names = bb.names.filter(F.col("rank") == rank).join(acc, F.col("id") == F.col("_acc"), "left_semi")
    rows = _with_cid(names, bb, "id", "catalogue_id").select("catalogue_id", F.col("name_alpha").alias("name"))
    return with_global_seq(rows, [name_order("name", collation), F.col("catalogue_id").asc()]).select(
        "seq", "catalogue_id", "name"
    )


def _with_links(names: DataFrame, bb: Backbone, columns: Sequence[str]) -> DataFrame:
    """``names`` with their current IDs and, where ``columns`` asks for them, registry and basionym IDs.

    The links are looked up with two IDs a name, so that its other columns move
    once, by name ID, and not again for every link.
    """
    rows = _with_cid(names, bb, "id", "catalogue_id")
    links = bb.names.select(F.col("id").alias("_of"), "preferred_registry_id", "basionym_id")
    if "registry_id" in columns:
        reg = bb.identifiers.filter(F.col("kind") == "registry").select(
            F.col("id").alias("_reg"), F.col("value").alias("registry_id")
        )
        reg = links.join(reg, F.col("preferred_registry_id") == F.col("_reg")).select("_of", "registry_id")
        rows = rows.join(reg, F.col("id") == F.col("_of"), "left").drop("_of")
    if "basionym_catalogue_id" in columns:
        basionyms = _with_cid(links.filter(F.col("basionym_id").isNotNull()), bb, "basionym_id", "basionym_catalogue_id")
        basionyms = basionyms.select("_of", "basionym_catalogue_id")
        rows = rows.join(basionyms, F.col("id") == F.col("_of"), "left").drop("_of")
    return rows


def _taxa(bb: Backbone) -> DataFrame:
    """Each taxon node's flags and the current ID of its parent's accepted name."""
    accepted = bb.placements.select(F.col("id").alias("_pl"), F.col("name_id").alias("_parent_name"))
    parents = bb.nodes.select(F.col("id").alias("_parent_node"), "taxon_name_id").join(
        accepted, F.col("taxon_name_id") == F.col("_pl")
    )
    parents = _with_cid(parents, bb, "_parent_name", "parent_catalogue_id").select("_parent_node", "parent_catalogue_id")
    taxa = bb.nodes.select(F.col("id").alias("taxon_db_id"), "parent_id", "is_hybrid", "is_fossil")
    return taxa.join(parents, F.col("parent_id") == F.col("_parent_node")).drop("parent_id", "_parent_node")


def placed_names(bb: Backbone, columns: Sequence[str] = NAME_ROW_COLUMNS, taxa: DataFrame | None = None) -> DataFrame:
    """Every placed name with its role, own, parent, basionym and registry IDs and taxon flags.

    The parent ID is the current ID of the accepted name of the parent of the
    name's taxon, so for a synonym it is the parent of its accepted name, not
    the accepted name. The root is its own parent.

    ``columns`` names those to return. ``taxa`` gives what they need of the
    taxa, by ``taxon_db_id``, in place of the nodes; names of other taxa are left out.
    """
    taxa = _taxa(bb) if taxa is None else taxa
    placed = placements_with_role(bb).select(F.col("taxon_id").alias("taxon_db_id"), F.col("name_id").alias("_placed"), "role")
    placed = placed.join(taxa, "taxon_db_id")
    rows = _with_links(bb.names, bb, columns).join(placed, F.col("id") == F.col("_placed"))
    return rows.withColumns({"rank_string": F.col("rank"), "name_string": F.col("name")}).select(*columns)


def unplaced_names(bb: Backbone, columns: Sequence[str] = NAME_ROW_COLUMNS) -> DataFrame:
    """Names without placement that are not deprecated, in the placed-name shape."""
    rows = _with_links(unplaced(bb).filter(_not_deprecated()), bb, columns)
    return rows.withColumns({
        "taxon_db_id": F.lit(None).cast("bigint"),
        "role": F.lit(UNPLACED),
        "parent_catalogue_id": F.lit(None).cast("string"),
        "rank_string": F.col("rank"),
        "name_string": F.col("name"),
        "is_hybrid": F.lit(None).cast("boolean"),
        "is_fossil": F.lit(None).cast("boolean"),
    }).select(*columns)


def sitemap_pages(
    bb: Backbone,
    release_date: dt.date = dt.date(2025, 6, 30),
    page_size: int = 45_000,
    base_url: str = DEFAULT_BASE_URL,
    collation: str | None = None,
) -> DataFrame:
    """Non-deprecated names in name order, cut into pages of ``page_size`` URLs.

    ``position`` counts from 0 over all names and ``page`` is ``position div
    page_size``, so every name lands on exactly one page.
    """
    names = _with_cid(bb.names.filter(_not_deprecated()), bb, "id", "catalogue_id").select(
        "catalogue_id", "name_alpha"
    )
    numbered = with_global_seq(names, [name_order("name_alpha", collation), F.col("catalogue_id").asc()])
    month = release_date.strftime("%Y-%m")
    return numbered.select(
        F.floor((F.col("seq") - 1) / F.lit(page_size)).cast("bigint").alias("page"),
        (F.col("seq") - 1).alias("position"),
        F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("catalogue_id"), F.lit("-" + month)).alias("loc"),
        F.lit(release_date).cast("date").alias("lastmod"),
        F.lit("yearly").alias("changefreq"),
    )
