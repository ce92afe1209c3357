"""Ancestor lists for a forest stored as an adjacency list.

The tree is walked top-down, one join per level: level 0 holds the tops (roots,
whose parent is themselves or absent, and orphans, whose parent is missing);
level k+1 holds the children of level k, each carrying its parent's ancestor
list plus the parent. Only nodes with children are walked; all others, most of a
taxonomy, join their parents once at the end. Every level is written once beside the checkpoints and read back,
so the plan stays short, its size is known to the next join, and the number of
jobs equals the tree depth, never the node count. Nodes that no
top reaches (cycles, or chains hanging from a cycle) get no lineage.

Each ancestor is a struct of caller-chosen payload columns, so callers can read
names, ranks or sort keys off the ancestor list with higher-order functions
instead of exploding it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.plans.storage import materialize, materialize_observed


def build_lineage(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    payload: Sequence[str],
    null_parent_is_root: bool = True,
    levels_per_write: int = 1,
) -> DataFrame:
    """Return one row per node that some top reaches.

    Columns: ``id``, ``parent_id``, ``node`` (the payload struct of the node,
    with ``id`` first), ``ancestors`` (payload structs from the top down to the
    parent, empty for a top), ``depth`` (length of ``ancestors``), ``top_id`` and
    ``rooted`` (the top is a real root: its parent is itself or NULL, rather
    than missing). A NULL parent marks a root when ``null_parent_is_root``, else
    an orphan. ``nodes`` must have unique ids. ``levels_per_write`` levels are
    joined in one plan before each write: more saves jobs on small trees but
    recomputes the upper level of each chunk, which costs on large levels.
    """
    fields = [F.col(id_col).alias("id")] + [F.col(c) for c in payload if c != id_col]
    parents = nodes.select(F.col(parent_col).alias("_child_of")).distinct()
    n, _ = materialize(
        nodes.select(
            F.col(id_col).alias("id"),
            F.col(parent_col).alias("parent_id"),
            F.struct(*fields).alias("node"),
        ).join(parents, F.col("id") == F.col("_child_of"), "left").withColumn("_inner", F.col("_child_of").isNotNull()).drop("_child_of"),
        "lineage-nodes",
    )
    is_root = F.col("parent_id") == F.col("id")
    if null_parent_is_root:
        is_root = F.col("parent_id").isNull() | is_root
    is_root = F.coalesce(is_root, F.lit(False))
    known = n.select(F.col("id").alias("_known"))
    orphans = n.filter(~is_root).join(
        known, F.col("parent_id") == F.col("_known"), "left_anti"
    )
    empty = F.array_compact(F.array(F.lit(None).cast(n.schema["node"].dataType)))
    tops = (
        n.filter(is_root)
        .withColumn("rooted", F.lit(True))
        .unionByName(orphans.withColumn("rooted", F.lit(False)))
        .select(
            "id",
            "parent_id",
            "node",
            empty.alias("ancestors"),
            F.lit(0).alias("depth"),
            F.col("id").alias("top_id"),
            "rooted",
        )
    )
    frontier, _ = materialize(tops, "lineage-level")
    levels = [frontier]
    inner, leaves = n.filter(~is_root & F.col("_inner")), n.filter(~is_root & ~F.col("_inner"))

    def step(parents_level: DataFrame, children: DataFrame = inner) -> DataFrame:
        parents = parents_level.select(
            F.col("id").alias("_pid"),
            F.concat("ancestors", F.array("node")).alias("_anc"),
            F.col("depth").alias("_pdepth"),
            "top_id",
            "rooted",
        )
        return children.join(parents, F.col("parent_id") == F.col("_pid")).select(
            "id",
            "parent_id",
            "node",
            F.col("_anc").alias("ancestors"),
            (F.col("_pdepth") + 1).alias("depth"),
            "top_id",
            "rooted",
        )

    # every node has one parent and the walk starts at the tops, so it ends
    while True:
        chunk, last = [], frontier
        for i in range(levels_per_write):
            last = step(last)
            chunk.append(last.withColumn("_step", F.lit(i)))
        written = chunk[0]
        for part in chunk[1:]:
            written = written.unionByName(part)
        final = levels_per_write - 1
        stored, seen = materialize_observed(
            written,
            "lineage-levels",
            {"rows": F.count(F.lit(1)), "deepest": F.count_if(F.col("_step") == final)},
        )
        if seen["rows"] > 0:
            levels.append(stored.drop("_step"))
        if seen["deepest"] == 0:
            break
        frontier = stored.filter(F.col("_step") == final).drop("_step")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    ends, _ = materialize(step(out, leaves), "lineage-leaves")
    return out.unionByName(ends)


def unreached(nodes: DataFrame, id_col: str, lineage: DataFrame) -> DataFrame:
    """Nodes of ``nodes`` that no top reaches: members of cycles and their descendants."""
    return nodes.join(
        lineage.select(F.col("id").alias("_reached")),
        F.col(id_col) == F.col("_reached"),
        "left_anti",
    )


def ways_up(nodes: DataFrame, id_col: str, parent_col: str, payload: Sequence[str]) -> DataFrame:
    """The ancestors of every node, reached from a top or not: ``id``, ``node``, ``ancestors``.

    A way up ends at a root, at a missing parent, or where a node would come a
    second time. The nodes of cycles, and those below them, are few: they are
    walked one parent at a time, all at once.
    """
    lineage = build_lineage(nodes, id_col, parent_col, payload).select("id", "node", "ancestors")
    fields = [F.col(id_col).alias("id")] + [F.col(c) for c in payload if c != id_col]
    looping, n = materialize(
        unreached(nodes, id_col, lineage).select(F.struct(*fields).alias("node"), F.col(parent_col).alias("next")), "looping"
    )
    if not n:
        return lineage
    parents = looping.select(F.col("node").alias("parent"), F.col("next").alias("after"))
    empty = F.array_compact(F.array(F.lit(None).cast(looping.schema["node"].dataType)))
    walks = looping.select(F.col("node.id").alias("id"), "node", empty.alias("ancestors"), "next")
    while n:
        again = (F.col("next") == F.col("id")) | F.array_contains("ancestors.id", F.col("next"))
        done, n = materialize_observed(
            walks.withColumn("open", ~again), "walks", {"open": F.count_if("open")}
        )
        n = n["open"]
        lineage = lineage.unionByName(done.where("not open").select("id", "node", "ancestors"))
        walks = done.where("open").join(parents, F.col("next") == F.col("parent.id")).select(
            "id", "node", F.concat(F.array("parent"), "ancestors").alias("ancestors"), F.col("after").alias("next")
        )
    return lineage


def nearest(ancestors: Column, predicate, field: str) -> Column:
    """``field`` of the nearest ancestor (closest to the node) matching ``predicate``."""
    hits = F.filter(F.reverse(ancestors), predicate)
    return F.get(hits, 0)[field]
