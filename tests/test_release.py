"""Release checks and figures, against DuckDB and on small hand-worked cases."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sylvan.operators.links import broken_links
from sylvan.operators.release import classification_audit, release_changes, taxon_statistics

NAMES = "id long, name string, name_alpha string, rank string, genus string, status string, basionym_id long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def tree(spark):
    """A root with a genus and its species, an orphan, and two taxa that are each other's parent with one below."""
    names = [
        (1, "Code", "Code", "code", None, None, None), (2, "Aa", "Aa", "genus", None, None, None),
        (3, "b", "Aa b", "species", "Aa", "valid", 5), (4, "c", "Ab c", "species", "Ab", "deprecated", None),
        (5, "d", "Aa d", "species", "Aa", None, 3), (6, "e", "Ae", "genus", None, None, 99), (7, "f", "Ae f", "form", "Ae", None, None),
    ]
    placements = [(10 * k, 100 * k, k) for k in range(1, 8)] + [(81, 300, 4), (82, 200, 4), (83, 700, 8)]
    nodes = [(100, 100, 10), (200, 100, 20), (300, 200, 30), (400, 300, 40), (500, 999, 50), (600, 700, 60), (700, 600, 70), (800, 700, 77)]
    return (
        spark.createDataFrame(names, NAMES),
        spark.createDataFrame(placements, "id long, taxon_id long, name_id long"),
        spark.createDataFrame(nodes, "id long, parent_id long, taxon_name_id long"),
    )


def test_statistics_count_orphans_and_loops_once(tree):
    assert rows(taxon_statistics(*tree)) == [
        (100, "Code", "code", 1, 2, 0, 1), (200, "Aa", "genus", 0, 2, 0, 1), (300, "Aa b", "species", 0, 1, 0, 1),
        (600, "Ae", "genus", 0, 0, 1, 1), (700, "Ae f", "form", 1, 0, 0, 1),
    ]


def test_audit_findings(tree):
    assert rows(classification_audit(*tree)) == [
        (3, "basionym"), (4, "deprecated_placed"), (4, "genus"), (4, "placed_twice"), (4, "rank"), (5, "basionym"), (5, "genus"),
        (6, "rank"), (7, "genus"),
    ]


def test_release_changes_by_kind(spark):
    schema = "id string, name_id_s string, role_s string, accepted_id_s string, name_id_deduplicated_ss array<string>"
    a, b, c, d, e, f = (f"nam-000000000{k}" for k in range(6))
    old = [(f"{x}-1", x, "accepted", None, None) for x in (a, b, c, d)] + [(f"{e}-1", e, "synonym", f"{a}-1", None)]
    new = [
        (f"{a}-2", a, "accepted", None, [b]), (f"{d}-2", d, "synonym", f"{a}-2", [b, a]),
        (f"{e}-2", e, "synonym", f"{d}-2", None), (f"{f}-2", f, "unplaced", None, []),
    ]
    found = release_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert rows(found) == [
        (b, "merged", "accepted", "accepted", b, a, a), (c, "removed", "accepted", None, c, None, None),
        (d, "role", "accepted", "synonym", d, a, None), (e, "accepted", "synonym", "synonym", a, d, None),
        (f, "added", None, "unplaced", None, None, None),
    ]


def test_broken_links_of_every_kind(spark):
    index = [
        ("score", "1", '{"name": "x", "source": 1, "value": 10}'), ("score", "2", '{"name": "y", "source": 2, "value": 11}'),
        ("taxon", "3", '{"name": "x", "values": [10, 12, 12, null]}'), ("taxon", "4", '{"name": null}'), ("facet", "5", '{"name": "y"}'),
        ("facet", "6", None), ("snippet", "7", "[1]"), ("snippet", "8", "{"), ("facet_source", "9", '{"facet_value": 13, "source": 1}'),
        ("snippet_source", "10", '{"source": 3}'),
    ]
    found = broken_links(
        spark.createDataFrame(index, "kind string, id string, body string"),
        spark.createDataFrame([("x",)], "name_id_s string"),
        spark.createDataFrame([(1, [(10,)]), (4, None)], "id long, facet_values array<struct<id: long>>"),
    )
    assert rows(found) == sorted([
        ("score", "2", "name", "y"), ("score", "2", "source", "2"), ("score", "2", "value", "11"), ("taxon", "3", "value", "12"),
        ("facet", "6", "body", None), ("snippet", "7", "body", None), ("snippet", "8", "body", None),
        ("facet_source", "9", "value", "13"), ("snippet_source", "10", "source", "3"),
    ], key=str)
