"""Checklists over name documents of the 16-name test tree, with hand-worked answers.

All names, IDs and lists are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from sylvan.operators import checklist as ck
from sylvan.sources.name_docs import DOC_SCHEMA, Checklists

V = "2025-06"

# id, name, role, parent or accepted id, path
DOCS = [
    (1, "Code", "accepted", None, "Code"),
    (2, "Rosales", "accepted", 1, "Code/Rosales"),
    (3, "Fagales", "accepted", 1, "Code/Fagales"),
    (4, "Rosaceae", "accepted", 2, "Code/Rosales/Rosaceae"),
    (5, "Fagaceae", "accepted", 3, "Code/Fagales/Fagaceae"),
    (6, "Orphanaceae", "accepted", 1, "Code/Orphanaceae"),
    (7, "Rosa", "accepted", 4, "Code/Rosales/Rosaceae/Rosa"),
    (8, "Fagus", "accepted", 5, "Code/Fagales/Fagaceae/Fagus"),
    (9, "Rosa", "synonym", 8, "Code/Fagales/Fagaceae/Fagus"),
    (10, "Rosa canina", "accepted", 7, "Code/Rosales/Rosaceae/Rosa/canina"),
    (11, "Rosa alba", "accepted", 7, "Code/Rosales/Rosaceae/Rosa/alba"),
    (12, "Rosa lutetiana", "synonym", 10, "Code/Rosales/Rosaceae/Rosa/canina"),
    (13, "Rosa dubia", "unplaced", None, None),
    (14, "Fagus falsa", "deprecated", None, None),
    (15, "Nullia vaga", "unplaced", None, None),
    (16, "Malaceae", "synonym", 4, "Code/Rosales/Rosaceae"),
]


def cid(n):
    return "nam-%010d" % n


def doc_row(n, name, role, link, path):
    row = {f.name: None for f in DOC_SCHEMA.fields}
    row.update(
        id=f"{cid(n)}-{V}",
        name_id_s=cid(n),
        classification_id_s=V,
        role_s=role,
        rank_s="code" if n == 1 else "genus" if name in ("Rosa", "Fagus") else "species" if " " in name else "family",
        parent_id_s=f"{cid(link)}-{V}" if role == "accepted" and link else None,
        accepted_id_s=f"{cid(link)}-{V}" if role == "synonym" else None,
        name_path_s=path,
        full_name_string_plain_s=name + " Auth.",
        full_name_string_alpha_s=name,
        name_id_deduplicated_ss=[cid(99)] if n == 12 else None,
    )
    return tuple(row[f.name] for f in DOC_SCHEMA.fields)


@pytest.fixture(scope="module")
def cl(spark):
    docs = spark.createDataFrame([doc_row(*d) for d in DOCS], DOC_SCHEMA)
    # Source 1 lists 11, retired 99 (with edge spaces), unplaced 13 and an unknown ID;
    # source 2 lists 10 only.
    scores = spark.createDataFrame(
        [(1, cid(11)), (1, f"  {cid(99)} "), (1, cid(13)), (1, cid(777)), (2, cid(10))],
        "source_id bigint, name_id string",
    )
    sources = spark.createDataFrame([], "id bigint, name string")
    requests = spark.createDataFrame([], "id bigint, source_id bigint")
    return Checklists(docs=docs, scores=scores, sources=sources, requests=requests, version=V)


def _ids(df, col="catalogue_id"):
    return sorted(int(r[0][4:]) for r in df.select(col).collect())


def test_resolution(cl):
    got = {(r.input_id.strip(), r.matched_by) for r in ck.resolve_ids(cl).filter("source_id = 1").collect()}
    assert got == {(cid(11), "id"), (cid(99), "retired"), (cid(13), "id"), (cid(777), None)}


def test_rows_of_a_list_with_a_retired_id(cl):
    rows = ck.checklist_rows(cl, with_doc=True).filter("source_id = 1")
    assert _ids(rows) == [1, 2, 4, 7, 10, 11, 12, 13]
    assert _ids(rows.filter("featured")) == [11, 12, 13]
    start = ck.common_ancestor(cl, rows).collect()
    assert [r.catalogue_id for r in start] == [cid(7)]


def test_synonyms_of_targets_only(cl):
    targets = ck.source_targets(cl).filter("source_id = 2")
    wanted = targets.select("source_id").distinct()
    rows = ck.checklist_rows(cl, targets, synonym_keys=wanted, with_doc=True)
    assert _ids(rows) == [1, 2, 4, 7, 10, 12]
    start = ck.common_ancestor(cl, rows).collect()
    assert [r.catalogue_id for r in start] == [cid(10)]


def test_synonym_path_and_link(cl):
    rows = {int(r.catalogue_id[4:]): r for r in ck.checklist_rows(cl).filter("source_id = 1").collect()}
    assert rows[12].path == "Code/Rosales/Rosaceae/Rosa/canina$Rosa$lutetiana"
    assert rows[12].parent_id == cid(10)
    assert rows[10].parent_id == cid(7)
    assert rows[1].parent_id is None and rows[13].path is None


def test_flat_order_puts_unplaced_first_then_path_order(cl):
    flat = ck.checklist_flat(ck.checklist_rows(cl, with_doc=True)).filter("source_id = 1").orderBy("seq")
    assert [int(r.catalogue_id[4:]) for r in flat.collect()] == [13, 1, 2, 4, 7, 11, 10, 12]
    assert flat.filter(F.col("taxonomic_status") == "synonym").first().accepted_id == cid(10)


def test_outline_marks_balance(cl):
    from sylvan.operators import outline as ol

    rows = ck.checklist_rows(cl, with_doc=True)
    marks = ol.checklist_outline(rows, ck.common_ancestor(cl, rows)).filter("source_id = 1").orderBy("seq").collect()
    assert [int(r.catalogue_id[4:]) for r in marks] == [7, 11, 10, 12]
    assert sum(r.opens for r in marks) == sum(r.closes for r in marks)
    assert [(r.depth, r.syn_start, r.syn_end) for r in marks] == [(0, False, False), (1, False, False), (1, False, False), (1, True, True)]
