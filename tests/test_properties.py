"""Properties on random forests and on the registry dump."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sylvan.plans.lineage import build_lineage


def walk(parents: dict[int, int]) -> dict[int, tuple[list[int], bool] | None]:
    """Plain upward walk: (ancestors from the top, reached a root) or None in a cycle."""
    out = {}
    for node in parents:
        chain, seen, cur = [], {node}, node
        while True:
            parent = parents[cur]
            if parent == cur:
                out[node] = (list(reversed(chain)), True)
                break
            if parent not in parents:
                out[node] = (list(reversed(chain)), False)
                break
            if parent in seen:
                out[node] = None
                break
            chain.append(parent)
            seen.add(parent)
            cur = parent
    return out


@st.composite
def forests(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    parents = {}
    for i in range(n):
        kind = draw(st.sampled_from(["root", "earlier", "missing", "any"]))
        if kind == "root" or i == 0:
            parents[i] = i
        elif kind == "earlier":
            parents[i] = draw(st.integers(min_value=0, max_value=i - 1))
        elif kind == "missing":
            parents[i] = 1000 + i
        else:
            parents[i] = draw(st.integers(min_value=0, max_value=n - 1))
    return parents


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(forests(), st.integers(min_value=1, max_value=5))
def test_lineage_equals_plain_walk(spark, parents, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        nodes = spark.createDataFrame(list(parents.items()), "id bigint, parent_id bigint").repartition(partitions)
        lin = build_lineage(nodes, "id", "parent_id", ["id"], null_parent_is_root=False)
        got = {
            r.id: ([a.id for a in r.ancestors], r.rooted)
            for r in lin.collect()
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = walk(parents)
    for node, expected in want.items():
        if expected is None:
            assert node not in got
        else:
            assert got[node] == expected, (node, parents)


