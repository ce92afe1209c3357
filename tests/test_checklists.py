import pytest
from sylvan.jobs import checklists as jobs
from sylvan.operators import checklist as ck
from sylvan.sources.name_docs import scan_checklists

QUERIES = [
    "scan_name_docs",
    "resolve_ids",
    "checklist_context",
    "checklist_synonyms",
    "checklist_rows",
    "checklist_flat",
    "checklist_appendix",
    "common_ancestor",
    "coldp_names",
    "coldp_taxa",
    "coldp_synonyms",
    "coldp_references",
    "source_metadata",
    "pending_exports",
]


def test_documents_are_not_kept_once_for_every_list(spark, sf001):
    jobs.checklist_appendix(spark, sf001)
    assert scan_checklists(spark, sf001).derived["members"].columns == ["source_id", "doc_id", "featured"]


def test_membership_has_one_row_per_document(spark, sf001):
    lists = scan_checklists(spark, sf001)
    members = ck.checklist_members(lists, ck.source_targets(lists))
    assert members.count() == members.select("doc_id").distinct().count()


def _documents_and_rows(spark, tables):
    lists = scan_checklists(spark, tables)
    members = ck.checklist_members(lists, ck.source_targets(lists))
    return [ck.describe_members(lists, members, with_doc=True, by_document=whole) for whole in (True, False)]


def test_flat_lists_of_whole_documents(spark, sf001):
    documents, rows = (ck.checklist_flat(r).collect() for r in _documents_and_rows(spark, sf001))
    assert documents and sorted(documents, key=str) == sorted(rows, key=str)


def test_appendices_of_whole_documents(spark, sf001):
    documents, rows = (ck.checklist_appendix(r).collect() for r in _documents_and_rows(spark, sf001))
    assert documents and sorted(documents, key=str) == sorted(rows, key=str)
