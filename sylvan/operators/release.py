"""What editors and users want to know about a release of the classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.operators.roles import ACCEPTED, SYNONYM
from sylvan.plans.lineage import nearest, ways_up

#: Ranks from high to low.
RANKS = ("code", "order", "family", "genus", "species", "subspecies", "variety", "form")
INFRASPECIFIC = ("subspecies", "variety", "form")
#: Characters of a name id; a document id has its version behind them.
NAME_ID_LENGTH = 14


def _states(docs: DataFrame) -> DataFrame:
    """Role and accepted name of every document."""
    accepted = F.when(F.col("role_s") == ACCEPTED, F.col("name_id_s")).when(
        F.col("role_s") == SYNONYM, F.substring("accepted_id_s", 1, NAME_ID_LENGTH)
    )
    return docs.select("id", F.col("name_id_s").alias("name_id"), F.col("role_s").alias("role"), accepted.alias("accepted"), "name_id_deduplicated_ss")


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of each name between two versions of the name documents.

    One row per name with a change: ``added``, ``merged`` (gone, but a new
    document lists it as a retired id), ``removed``, ``role`` or ``accepted``
    (it has another accepted name). Of several documents of a name, the one with
    the smallest id counts. ``merged_into`` names the name that took a merged one
    over; the new role and accepted name are then those of that name's document.
    """
    old, new = _states(old), _states(new)

    def by_name(states: DataFrame, name: str) -> DataFrame:
        return states.groupBy("name_id").agg(F.min_by(F.struct("role", "accepted"), "id").alias(name))

    heirs = (
        new.select("id", F.explode("name_id_deduplicated_ss").alias("retired"), "name_id", "role", "accepted")
        .groupBy(F.col("retired").alias("name_id"))
        .agg(F.min_by(F.struct("role", "accepted", F.col("name_id").alias("name")), "id").alias("heir"))
    )
    both = by_name(old, "o").join(by_name(new, "n"), "name_id", "full").join(heirs, "name_id", "left")
    change = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull() & F.col("heir").isNotNull(), "merged")
        .when(F.col("n").isNull(), "removed")
        .when(~F.col("o.role").eqNullSafe(F.col("n.role")), "role")
        .when(~F.col("o.accepted").eqNullSafe(F.col("n.accepted")), "accepted")
    )
    merged = F.col("change") == "merged"

    def after(field: str) -> Column:
        return F.when(merged, F.col("heir")[field]).otherwise(F.col("n")[field])

    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "name_id",
        "change",
        F.col("o.role").alias("old_role"),
        after("role").alias("new_role"),
        F.col("o.accepted").alias("old_accepted"),
        after("accepted").alias("new_accepted"),
        F.when(merged, F.col("heir.name")).alias("merged_into"),
    )


def _named_nodes(names: DataFrame, placements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every taxon node with its accepted name, if it has one."""
    accepted = placements.select(F.col("id").alias("taxon_name_id"), "name_id")
    own = names.select(F.col("id").alias("name_id"), "name", "name_alpha", "rank", "genus")
    return nodes.select("id", "parent_id", "taxon_name_id").join(accepted, "taxon_name_id", "left").join(own, "name_id", "left")


def classification_audit(names: DataFrame, placements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Names that contradict the rest of the classification: ``id``, ``finding``.

    ``placed_twice``: placed on several taxa. ``deprecated_placed``: deprecated,
    yet placed. ``rank``: accepted under a name of the same or a lower rank.
    ``genus``: its genus string is not the nearest genus above it, or there is
    none. ``basionym``: its basionym has a basionym itself.
    """
    known = names.select("id")
    placed = placements.select(F.col("name_id").alias("id"), "taxon_id")
    twice = placed.groupBy("id").agg(F.min("taxon_id").alias("a"), F.max("taxon_id").alias("b")).where("a <> b").join(known, "id", "left_semi")
    deprecated = names.where("status = 'deprecated'").join(placed, "id", "left_semi")

    up = ways_up(_named_nodes(names, placements, nodes), "id", "parent_id", ["parent_id", "name_id", "name", "rank", "genus"])
    accepted = up.where("node.name_id IS NOT NULL AND node.rank IS NOT NULL")
    level = F.create_map(*[F.lit(x) for k, rank in enumerate(RANKS) for x in (rank, k)])
    above = F.when(F.size("ancestors") > 0, F.element_at("ancestors", -1))
    too_high = accepted.where(level[F.col("node.rank")] <= level[above["rank"]])
    genus_above = nearest(F.col("ancestors"), lambda x: x["rank"] == "genus", "name")
    astray = accepted.where(F.col("node.genus").isNotNull() & ~F.col("node.genus").eqNullSafe(genus_above))

    derived = names.where("basionym_id IS NOT NULL")
    chained = derived.join(derived.select(F.col("id").alias("basionym_id")), "basionym_id", "left_semi")
    findings = {
        "placed_twice": twice.select("id"),
        "deprecated_placed": deprecated.select("id"),
        "rank": too_high.select(F.col("node.name_id").alias("id")).distinct(),
        "genus": astray.select(F.col("node.name_id").alias("id")).distinct(),
        "basionym": chained.select("id"),
    }
    out = None
    for finding, ids in findings.items():
        part = ids.select("id", F.lit(finding).alias("finding"))
        out = part if out is None else out.unionByName(part)
    return out


def taxon_statistics(names: DataFrame, placements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Genera, species, infraspecific taxa and synonyms below every taxon that has others below it.

    Synonyms are distinct names, those of the taxon itself included. Taxa that
    the root does not reach are counted too; none lies below itself.
    """
    named = _named_nodes(names, placements, nodes)
    up = ways_up(named, "id", "parent_id", ["rank"]).select("id", "node.rank", F.col("ancestors.id").alias("above"))
    below = up.select("rank", F.explode("above").alias("node_id")).groupBy("node_id").agg(
        F.count_if(F.col("rank") == "genus").alias("genera"),
        F.count_if(F.col("rank") == "species").alias("species"),
        F.count_if(F.col("rank").isin(*INFRASPECIFIC)).alias("infraspecific"),
    )
    synonyms = placements.join(nodes.select(F.col("taxon_name_id").alias("id")), "id", "left_anti").select(F.col("taxon_id").alias("id"), "name_id")
    held = (
        synonyms.join(up, "id")
        .select(F.explode(F.concat(F.array("id"), "above")).alias("node_id"), "name_id")
        .distinct()
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("synonyms"))
    )
    own = named.select(F.col("id").alias("node_id"), "name_alpha", "rank")
    return below.join(own, "node_id").join(held, "node_id", "left").select(
        "node_id", "name_alpha", "rank", "genera", "species", "infraspecific", F.coalesce("synonyms", F.lit(0)).alias("synonyms")
    )
