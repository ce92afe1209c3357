"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.plans.storage import materialize_observed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node it reaches.

    Returns ``node`` and ``component`` for the nodes of edges between two
    different nodes. Alternates two steps until nothing changes: every node
    ties its larger neighbours to its smallest one, then its smaller ones.
    The number of steps grows with the logarithm of the largest component.
    Edges with a null end are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a > b").distinct()
    seen = None
    while True:
        metrics = {"rows": F.count(F.lit(1)), "digest": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
        edges, state = materialize_observed(_small_star(_large_star(edges)), "edges", metrics)
        if state == seen or not state["rows"]:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()
