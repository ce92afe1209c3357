"""Checklist jobs over the name documents, source scores and export queue under ``tables``.

Every job covers all sources in one plan, keyed by ``source_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.operators import checklist as ck
from sylvan.operators import coldp
from sylvan.operators import outline as ol
from sylvan.operators.requests import pending_exports as _pending_exports
from sylvan.plans.storage import materialize
from sylvan.sources.name_docs import scan_checklists, scan_name_docs as _scan_name_docs


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of every source's checklist with their lists; who is in which list is worked out once per session."""
    return _described(spark, tables, by_document=True)


def _described(spark: SparkSession, tables: str, by_document: bool) -> DataFrame:
    cl = scan_checklists(spark, tables)
    if "members" not in cl.derived:
        cl.derived["members"], _ = materialize(ck.checklist_members(cl, ck.source_targets(cl)), "checklist-members")
    return ck.describe_members(cl, cl.derived["members"], with_doc=True, by_document=by_document)


def _rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every source's checklist rows with their documents."""
    return _described(spark, tables, by_document=False)


def scan_name_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Name documents of the current classification version."""
    return _scan_name_docs(spark, tables)


def resolve_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every listed ID of every source resolved to a document, or not."""
    return ck.resolve_ids(scan_checklists(spark, tables))


def checklist_context(spark: SparkSession, tables: str) -> DataFrame:
    """Each source's targets with their accepted names and ancestors."""
    cl = scan_checklists(spark, tables)
    return ck.checklist_context(cl, ck.source_targets(cl))


def checklist_synonyms(spark: SparkSession, tables: str) -> DataFrame:
    """All synonyms of each source's targets' accepted names."""
    cl = scan_checklists(spark, tables)
    return ck.checklist_synonyms(cl, ck.source_targets(cl))


def checklist_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per name per source checklist."""
    return _rows(spark, tables).drop("doc_id", "doc")


def checklist_flat(spark: SparkSession, tables: str) -> DataFrame:
    """The flat 12-column table of every source checklist."""
    return ck.checklist_flat(_documents(spark, tables))


def checklist_appendix(spark: SparkSession, tables: str) -> DataFrame:
    """Unplaced then deprecated names of every source checklist."""
    return ck.checklist_appendix(_documents(spark, tables))


def common_ancestor(spark: SparkSession, tables: str) -> DataFrame:
    """Where each source's printed tree starts."""
    return ck.common_ancestor(scan_checklists(spark, tables), _documents(spark, tables))


def checklist_outline(spark: SparkSession, tables: str) -> DataFrame:
    """Nesting marks of every source's printed tree."""
    cl = scan_checklists(spark, tables)
    rows = _documents(spark, tables)
    return ol.checklist_outline(rows, ck.common_ancestor(cl, rows)).drop("doc")


def abbreviate_genus(spark: SparkSession, tables: str) -> DataFrame:
    """Display names of every source's printed tree with genera abbreviated."""
    cl = scan_checklists(spark, tables)
    rows = _documents(spark, tables)
    return ol.abbreviate_genus(ol.checklist_outline(rows, ck.common_ancestor(cl, rows)))


def coldp_names(spark: SparkSession, tables: str) -> DataFrame:
    """Exchange-format name table of every source checklist."""
    return ck.in_each_list(coldp.coldp_names(_documents(spark, tables), "lists"))


def coldp_taxa(spark: SparkSession, tables: str) -> DataFrame:
    """Exchange-format taxon table of every source checklist."""
    return ck.in_each_list(coldp.coldp_taxa(_documents(spark, tables), "lists"))


def coldp_synonyms(spark: SparkSession, tables: str) -> DataFrame:
    """Exchange-format synonym table of every source checklist."""
    return ck.in_each_list(coldp.coldp_synonyms(_documents(spark, tables), "lists"))


def coldp_references(spark: SparkSession, tables: str) -> DataFrame:
    """Exchange-format reference table of every source checklist."""
    return coldp.coldp_references(_rows(spark, tables))


def coldp_contributors(spark: SparkSession, tables: str) -> DataFrame:
    """Editors and expert networks credited in every source checklist."""
    return coldp.coldp_contributors(_rows(spark, tables))


def source_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Package title and description of every source."""
    return coldp.source_metadata(scan_checklists(spark, tables).sources)


def pending_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Export requests still pending, oldest first."""
    cl = scan_checklists(spark, tables)
    return _pending_exports(cl.requests, cl.sources)
