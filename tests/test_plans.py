"""Physical-plan properties that matter at scale."""

import re

import pytest

from sylvan.jobs import checklists
from sylvan.operators.lookups import placed_names, unplaced_names
from sylvan.plans import lineage
from sylvan.sources.tables import scan_backbone


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_filter_reaches_the_scan(spark, sf001):
    df = checklists.scan_name_docs(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(classification_id_s), EqualTo(classification_id_s,2025-06)]" in plan


def test_narrow_projection_reads_few_columns(spark, sf001):
    from sylvan.sources.tables import read_table

    df = read_table(spark, sf001, "name_records").select("id", "status").filter("status = 'deprecated'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,status:string>" in plan


def _moved(df, column: str) -> int:
    """How many exchanges of the plan move ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"^\(\d+\) Exchange\nInput \[\d+\]: \[.*\b{column}#", plan, re.MULTILINE))


@pytest.fixture
def joined_by_shuffle(spark):
    """Tables too large to send to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_name_columns_move_once(joined_by_shuffle, sf001):
    bb = scan_backbone(joined_by_shuffle, sf001)
    assert _moved(placed_names(bb), "authors") == 1
    assert _moved(unplaced_names(bb), "authors") == 1


def test_nodes_without_children_are_joined_once(joined_by_shuffle, monkeypatch):
    # made-up tree: a chain of four nodes, the last with 20 children
    tree = [(1, 1), (2, 1), (3, 2), (4, 3), *((k, 4) for k in range(5, 25))]
    nodes = joined_by_shuffle.createDataFrame(tree, "id long, parent_id long")
    walked = []
    stored = lineage.materialize_observed
    monkeypatch.setattr(lineage, "materialize_observed", lambda *a: walked.append(stored(*a)) or walked[-1])
    found = {r.id: [a.id for a in r.ancestors] for r in lineage.build_lineage(nodes, "id", "parent_id", ["id"]).collect()}
    assert found == {1: [], 2: [1], 3: [1, 2], 4: [1, 2, 3]} | {k: [1, 2, 3, 4] for k in range(5, 25)}
    assert [seen["rows"] for _, seen in walked] == [1, 1, 1, 0]
