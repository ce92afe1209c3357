"""A 16-name tree with hand-worked answers.

Names (all made up for the test): a root, two orders, three families (one
without order), two genera named Rosa (homonyms, one a synonym of Fagus),
species, a synonym also holding a retired ID, unplaced names (one deprecated,
one without status) and a family-rank synonym. Taxon, placement and identifier
ids are unrelated to name ids, so joins on the wrong key fail.
"""

import datetime as dt

import pytest
from sylvan.operators import lookups as lk
from sylvan.sources.tables import Backbone

RECENT = dt.datetime(2025, 6, 20)
OLD = dt.datetime(2020, 1, 1)

# id, name_alpha, rank, accepted parent / synonym-of / None, role, recent, status
TREE = [
    (1, "Code", "code", 1, "accepted", False, "valid"),
    (2, "Rosales", "order", 1, "accepted", False, "valid"),
    (3, "Fagales", "order", 1, "accepted", False, "valid"),
    (4, "Rosaceae", "family", 2, "accepted", False, "valid"),
    (5, "Fagaceae", "family", 3, "accepted", False, "valid"),
    (6, "Orphanaceae", "family", 1, "accepted", False, "valid"),
    (7, "Rosa", "genus", 4, "accepted", False, "valid"),
    (8, "Fagus", "genus", 5, "accepted", False, "valid"),
    (9, "Rosa", "genus", 8, "synonym", False, "valid"),
    (10, "Rosa canina", "species", 7, "accepted", True, "valid"),
    (11, "Rosa alba", "species", 7, "accepted", False, "valid"),
    (12, "Rosa lutetiana", "species", 10, "synonym", True, "valid"),
    (13, "Rosa dubia", "species", None, "unplaced", True, "valid"),
    (14, "Fagus falsa", "species", None, "unplaced", True, "deprecated"),
    (15, "Nullia vaga", "species", None, "unplaced", True, None),
    (16, "Malaceae", "family", 4, "synonym", True, "valid"),
]


def cid(n: int) -> str:
    return "nam-%010d" % n


@pytest.fixture(scope="module")
def bb(spark):
    names, idents, places, nodes = [], [], [], []
    for n, alpha, rank, link, role, recent, status in TREE:
        words = alpha.split(" ")
        genus = words[0] if rank == "species" else None
        names.append(
            (n, 1000 + n, None, None, 1, words[-1], alpha, genus, None, "Auth.", rank, status, 1900, None,
             "Edited.", OLD, RECENT if recent else OLD)
        )
        idents.append((1000 + n, n, "local", cid(n)))
        if role == "accepted":
            places.append((700 + n, 500 + n, n))
            nodes.append((500 + n, 500 + link, 700 + n, False, False))
        elif role == "synonym":
            places.append((700 + n, 500 + link, n))
    idents.append((2012, 12, "local", cid(99)))
    spark_names = spark.createDataFrame(
        names,
        "id bigint, prescribed_id bigint, preferred_registry_id bigint, basionym_id bigint, user_id bigint, "
        "name string, name_alpha string, genus string, species string, authors string, rank string, status string, "
        "year int, citation_micro string, change_log string, created timestamp_ntz, modified timestamp_ntz",
    )
    return Backbone(
        names=spark_names,
        identifiers=spark.createDataFrame(idents, "id bigint, name_id bigint, kind string, value string"),
        placements=spark.createDataFrame(places, "id bigint, taxon_id bigint, name_id bigint"),
        nodes=spark.createDataFrame(
            nodes, "id bigint, parent_id bigint, taxon_name_id bigint, is_hybrid boolean, is_fossil boolean"
        ),
        editors=spark.createDataFrame([(1, "A. Editor", None)], "id bigint, name string, orcid_id string"),
    )


def test_retired_deprecated_and_unplaced(bb):
    assert [(r.deduplicated_id, r.prescribed_id) for r in lk.retired_id_lookup(bb).collect()] == [(cid(99), cid(12))]
    assert [r.catalogue_id for r in lk.deprecated_names(bb).collect()] == [cid(14)]
    assert [r.id for r in lk.unplaced_names(bb).collect()] == [13]


def test_sitemap_pages_of_five(bb):
    rows = lk.sitemap_pages(bb, page_size=5).collect()
    sizes = {}
    for r in rows:
        sizes[r.page] = sizes.get(r.page, 0) + 1
    assert sizes == {0: 5, 1: 5, 2: 4}
    assert not any(cid(14) in r.loc or cid(15) in r.loc for r in rows)
