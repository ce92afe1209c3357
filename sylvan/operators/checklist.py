"""Checklists: the names a data source scores, expanded to their place in the tree.

Every operator works on all lists at once, keyed by a list column (``source_id``
for a source's checklist, ``request_id`` for an export request), so one plan
serves every source. Who is in which list is kept as one row per document with
the set of its lists, because every target shares the root and the upper levels
of the tree with every other target, and a document stands in many lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.functions.text import trim_spaces
from sylvan.plans.lineage import build_lineage
from sylvan.plans.numbering import with_global_seq, with_seq_within
from sylvan.plans.storage import materialize, materialize_observed
from sylvan.sources.name_docs import Checklists

BARE_ID = "^nam-[0-9]{10}$"

ACCEPTED, SYNONYM, UNPLACED, DEPRECATED = "accepted", "synonym", "unplaced", "deprecated"


def resolve_ids(cl: Checklists, scores: DataFrame | None = None) -> DataFrame:
    """Resolve each listed ID to a document of the checklist version.

    The ID is trimmed of spaces; a bare ID gets the version appended. It
    matches a document ID exactly, else the retired IDs of a document (the
    smallest document ID wins), else nothing. One row per score row:
    ``(source_id, input_id, doc_id, matched_by)``.
    """
    scores = cl.scores if scores is None else scores
    trimmed = trim_spaces(F.col("input_id"))
    probe = scores.select("source_id", F.col("name_id").alias("input_id")).select(
        "*",
        trimmed.alias("_trimmed"),
        F.when(trimmed.rlike(BARE_ID), F.concat(trimmed, F.lit("-" + cl.version))).otherwise(trimmed).alias("_key"),
    )
    by_id = cl.docs.select(F.col("id").alias("_by_id"))
    by_retired = (
        cl.docs.select("id", F.explode("name_id_deduplicated_ss").alias("_retired"))
        .groupBy("_retired")
        .agg(F.min("id").alias("_by_retired"))
    )
    out = probe.join(by_id, F.col("_key") == F.col("_by_id"), "left").join(
        by_retired, F.col("_trimmed") == F.col("_retired"), "left"
    )
    return out.select(
        "source_id",
        "input_id",
        F.coalesce("_by_id", "_by_retired").alias("doc_id"),
        F.when(F.col("_by_id").isNotNull(), F.lit("id"))
        .when(F.col("_by_retired").isNotNull(), F.lit("retired"))
        .alias("matched_by"),
    )


def source_targets(cl: Checklists) -> DataFrame:
    """Distinct resolved targets of every source: ``(source_id, doc_id)``.

    Built once per ``Checklists`` and materialised, as several jobs start from it.
    """
    if "source_targets" not in cl.derived:
        targets = resolve_ids(cl).filter(F.col("doc_id").isNotNull()).select("source_id", "doc_id").distinct()
        cl.derived["source_targets"], _ = materialize(targets, "source-targets")
    return cl.derived["source_targets"]


def doc_lineage(cl: Checklists) -> DataFrame:
    """Ancestor document IDs of every accepted document, from the top down (memoised).

    ``rooted`` is true when the chain ends at a ``code``-rank document without
    a parent; a missing parent ends the chain early.
    """
    if "doc_lineage" not in cl.derived:
        acc = cl.docs.filter(F.col("role_s") == ACCEPTED).select("id", "parent_id_s", "rank_s")
        lin = build_lineage(acc, "id", "parent_id_s", ["id", "rank_s"], null_parent_is_root=True)
        top_rank = F.coalesce(F.get(F.col("ancestors"), 0)["rank_s"], F.col("node.rank_s"))
        cl.derived["doc_lineage"] = lin.select(
            "id",
            F.transform("ancestors", lambda a: a["id"]).alias("ancestors"),
            "depth",
            (F.col("rooted") & (top_rank == "code")).alias("rooted"),
        )
    return cl.derived["doc_lineage"]


def _rows_by_list(documents: DataFrame, key: str) -> DataFrame:
    """``(key, doc_id, featured)`` rows of documents with the lists that name them (``listed``) and ``others``."""
    found = documents.select("doc_id", F.inline(_marked(key, F.col("listed"), F.col("others"))))
    return found.select(key, "doc_id", "featured")


def _marked(key: str, listed: Column, others: Column) -> Column:
    """Both sets of lists in one array, with a flag for those that name the document."""
    mark = lambda lists, featured: F.transform(lists, lambda k: F.struct(k.alias(key), F.lit(featured).alias("featured")))
    return F.concat(mark(listed, True), mark(others, False))


def _none() -> Column:
    return F.array().cast("array<bigint>")


def checklist_context(cl: Checklists, targets: DataFrame, key: str = "source_id", by_document: bool = False) -> DataFrame:
    """Each target, its accepted document if it is a synonym, and all ancestors.

    Unplaced and deprecated targets give only themselves. One row per distinct
    ``(key, doc_id, featured)``; ``featured`` marks the listed target itself.

    The lists climb the tree as sets, one level at a time, so that a genus joins a
    list once and not once for every species. ``by_document`` gives these sets: one row
    per document with ``listed``, the lists that name it, and ``others``, the lists that it
    joins through a synonym or a name below it.
    """
    docs = cl.docs.select(F.col("id").alias("_doc"), "role_s", "accepted_id_s")
    entry = lambda doc, by_synonym: F.struct(doc.alias("doc_id"), F.lit(by_synonym).alias("by_synonym"))
    entries = F.array(entry(F.col("doc_id"), False), entry(F.when(F.col("role_s") == SYNONYM, F.col("accepted_id_s")), True))
    named = (
        targets.join(docs, F.col("doc_id") == F.col("_doc"))
        .select(F.col(key).cast("bigint").alias("list"), F.inline(entries))
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("by_synonym"), F.col("list"))).alias("listed"),
            F.collect_set(F.when(F.col("by_synonym"), F.col("list"))).alias("others"),
        )
    )
    tree = doc_lineage(cl).select(F.col("id").alias("doc_id"), F.get("ancestors", F.size("ancestors") - 1).alias("parent"), "depth")
    nodes, seen = materialize_observed(
        named.join(tree, "doc_id", "full").withColumns({c: F.coalesce(c, _none()) for c in ("listed", "others")}),
        "context-nodes",
        {"deepest": F.max("depth")},
    )
    # an accepted name outside the tree does not join a list through its synonyms
    found = nodes.where("depth IS NULL AND size(listed) > 0").select("doc_id", "listed", _none().alias("others"))
    below = None
    for depth in range(-1 if seen["deepest"] is None else seen["deepest"], -1, -1):
        level = nodes.where(F.col("depth") == depth)
        if below is not None:
            level = level.join(below, level["doc_id"] == below["above"], "left")
            level = level.withColumn("others", F.array_union("others", F.coalesce("climbed", _none())))
        level = level.select("doc_id", "parent", "listed", "others").where("size(listed) + size(others) > 0")
        level, _ = materialize(level, "context-level")
        found = found.unionByName(level.drop("parent"))
        below = level.groupBy(F.col("parent").alias("above")).agg(
            F.array_distinct(F.flatten(F.collect_list(F.array_union("listed", "others")))).alias("climbed")
        )
    return found if by_document else _rows_by_list(found, key)


def checklist_synonyms(cl: Checklists, targets: DataFrame, key: str = "source_id", by_document: bool = False) -> DataFrame:
    """All synonyms of each target's accepted name; ancestors' synonyms are not added.

    ``featured`` is true only when the synonym is itself a target of the list.
    ``by_document`` gives one row per synonym with ``lists``, the lists that it joins.
    """
    docs = cl.docs.select(F.col("id").alias("_doc"), "role_s", "accepted_id_s")
    anchors = (
        targets.join(docs, F.col("doc_id") == F.col("_doc"))
        .filter(F.col("role_s").isin(ACCEPTED, SYNONYM))
        .groupBy(F.when(F.col("role_s") == SYNONYM, F.col("accepted_id_s")).otherwise(F.col("doc_id")).alias("_anchor"))
        .agg(F.collect_set(F.col(key).cast("bigint")).alias("lists"))
    )
    syns = cl.docs.filter(F.col("accepted_id_s").isNotNull()).select(
        F.col("id").alias("doc_id"), F.col("accepted_id_s").alias("_acc")
    )
    found = syns.join(anchors, F.col("_anchor") == F.col("_acc")).select("doc_id", "lists")
    if by_document:
        return found
    named = targets.groupBy("doc_id").agg(F.collect_set(F.col(key).cast("bigint")).alias("named"))
    named = found.join(named, "doc_id", "left").withColumn("named", F.coalesce("named", _none()))
    return _rows_by_list(
        named.select("doc_id", F.array_intersect("lists", "named").alias("listed"), F.array_except("lists", "named").alias("others")), key
    )


def _path(role: Column, name_path: Column, alpha: Column) -> Column:
    return (
        F.when(role == ACCEPTED, name_path)
        .when(role == SYNONYM, F.concat(name_path, F.lit("$"), F.translate(alpha, " ", "$")))
    )


def checklist_members(
    cl: Checklists,
    targets: DataFrame,
    key: str = "source_id",
    synonym_keys: DataFrame | None = None,
) -> DataFrame:
    """Who is in which list: one row per document, ``(key, doc_id, featured)``.

    ``key`` is an array of the lists that hold the document, and ``featured`` an array that
    tells for each of them whether it names the document itself.

    ``synonym_keys`` names the lists (by ``key``) whose targets' synonyms are
    added as well.
    """
    members = checklist_context(cl, targets, key, by_document=True)
    if synonym_keys is not None:
        wanted = targets.join(synonym_keys.select(key).distinct(), key, "left_semi")
        added = checklist_synonyms(cl, wanted, key, by_document=True).select("doc_id", F.col("lists").alias("added"))
        members = members.join(added, "doc_id", "full").select(
            "doc_id",
            F.coalesce("listed", _none()).alias("listed"),
            F.array_union(F.coalesce("others", _none()), F.coalesce("added", _none())).alias("others"),
        )
    lists = members.select("doc_id", _marked(key, F.col("listed"), F.array_except("others", "listed")).alias("lists"))
    return lists.select(F.col("lists")[key].alias(key), "doc_id", F.col("lists.featured").alias("featured"))


def checklist_rows(
    cl: Checklists,
    targets: DataFrame | None = None,
    key: str = "source_id",
    synonym_keys: DataFrame | None = None,
    with_doc: bool = False,
) -> DataFrame:
    """One row per name per list with featured flag, link and sortable path.

    ``parent_id`` is the unversioned parent for accepted names and the accepted
    name for synonyms; ``path`` is the name path, with ``$`` and the name
    appended for synonyms. With ``with_doc`` the document struct is kept as
    ``doc``.
    """
    targets = source_targets(cl) if targets is None else targets
    return describe_members(cl, checklist_members(cl, targets, key, synonym_keys), key, with_doc)


def describe_members(
    cl: Checklists, members: DataFrame, key: str = "source_id", with_doc: bool = False, by_document: bool = False
) -> DataFrame:
    """The rows of ``checklist_rows`` for the documents of ``checklist_members``.

    A document stands in many lists, so only the members are worth keeping: this
    join reads no more of the documents than the columns that are used.
    ``by_document`` gives one row per document, with its ``lists`` instead of ``key`` and
    ``featured``: what depends on the document alone is then worked out once (see ``in_each_list``).
    """
    docs = cl.docs.withColumnRenamed("id", "_doc")
    members = members.select("doc_id", F.arrays_zip(key, "featured").alias("lists"))
    rows = members.join(docs, F.col("doc_id") == F.col("_doc"))
    if not by_document:
        rows = rows.select("*", F.inline("lists"))
    role = F.col("role_s")
    cols = [
        "lists" if by_document else key,
        F.col("name_id_s").alias("catalogue_id"),
        F.col("full_name_string_plain_s").alias("name"),
        role.alias("role"),
        F.col("rank_s").alias("rank"),
        F.when(role == ACCEPTED, F.substring("parent_id_s", 1, 14))
        .when(role == SYNONYM, F.substring("accepted_id_s", 1, 14))
        .alias("parent_id"),
        _path(role, F.col("name_path_s"), F.col("full_name_string_alpha_s")).alias("path"),
    ]
    if not by_document:
        cols.append("featured")
    if with_doc:
        cols += ["doc_id", F.struct(*[F.col(c) for c in docs.columns if c != "_doc"]).alias("doc")]
    return rows.select(*cols)


def by_document(rows: DataFrame, key: str = "source_id") -> DataFrame:
    """Rows of ``describe_members`` with ``lists``: rows that stand for one list get it as their only one."""
    return rows if "lists" in rows.columns else rows.withColumn("lists", F.array(F.struct(key)))


def in_each_list(documents: DataFrame, key: str = "source_id", featured: bool = False) -> DataFrame:
    """Rows of documents with their ``lists`` as one row per list, which ``key`` names."""
    rest = [c for c in documents.columns if c != "lists"]
    rows = documents.select(F.explode("lists").alias("_list"), *rest)
    return rows.select(F.col("_list")[key].alias(key), *rest, *([F.col("_list.featured").alias("featured")] if featured else []))


def path_order(path: Column, role: Column, alpha: Column, cid: Column) -> Column:
    """Sort key of a checklist row: path split on ``/`` (NULL first), synonyms after
    accepted names, then full name and ID. Never NULL, so it suits ``min_by``."""
    return F.struct(
        path.isNotNull().alias("has_path"),
        F.coalesce(F.split(path, "/"), F.array().cast("array<string>")).alias("steps"),
        (role == SYNONYM).alias("is_synonym"),
        F.coalesce(alpha, F.lit("")).alias("alpha"),
        F.coalesce(cid, F.lit("")).alias("cid"),
    )


def ordered_lists(
    rows: DataFrame, key: str, order: Column, columns: list[Column], beside: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each list in an order that depends on their documents alone.

    The documents are sorted once, and the lists then by the places of their
    documents, so that no text is sorted or moved once for every list that holds it.
    ``rows`` holds one row per document with its ``lists``, or one per document and list.
    Returns the lists (``key``, ``featured``, ``place``, ``seq`` and the columns ``beside``) and the
    documents (``place`` and ``columns``).
    """
    whole = "lists" in rows.columns
    docs = rows.select("doc_id", order.alias("_order"), *columns, *(["lists"] if whole else []))
    docs = docs if whole else docs.dropDuplicates(["doc_id"])
    kept = [c for c in docs.columns if c != "_order"]
    docs = with_global_seq(docs, [F.col("_order").asc(), F.col("doc_id").asc()], "place", keep=kept)
    if whole:
        members = in_each_list(docs.select("lists", "place", *beside), key, featured=True)
        docs = docs.drop("lists")
    else:
        members = rows.select(key, "doc_id", "featured").join(docs.select("doc_id", "place", *beside), "doc_id").drop("doc_id")
    return with_seq_within(members, [key], [F.col("place").asc()]), docs.drop("doc_id")


def checklist_flat(rows: DataFrame, key: str = "source_id") -> DataFrame:
    """The flat 12-column checklist table, numbered per list in path order.

    ``rows`` must come from ``checklist_rows(..., with_doc=True)``, or from
    ``describe_members`` by document.
    """
    d = F.col("doc")
    columns = [
        F.col("catalogue_id"),
        F.col("doc.full_name_string_plain_s").alias("scientific_name"),
        F.col("role").alias("taxonomic_status"),
        F.col("rank"),
        F.when(F.col("role") == ACCEPTED, F.col("parent_id")).alias("parent_id"),
        F.when(F.col("role") == SYNONYM, F.col("parent_id")).alias("accepted_id"),
        F.col("path").alias("name_path"),
        d["full_name_string_no_authors_plain_s"].alias("name_no_authors"),
        d["authors_string_s"].alias("authors"),
        F.coalesce(d["citation_micro_t"], d["citation_micro_s"]).alias("micro_citation"),
        d["nomenclatural_status_s"].alias("nomenclatural_status"),
    ]
    order = path_order(F.col("path"), F.col("role"), d["full_name_string_alpha_s"], F.col("catalogue_id"))
    lists, docs = ordered_lists(rows, key, order, columns)
    return lists.withColumn("named_in_list", F.col("featured").cast("int")).join(docs, "place").select(
        key, "seq", "catalogue_id", "scientific_name", "taxonomic_status", "named_in_list", "rank",
        "parent_id", "accepted_id", "name_path", "name_no_authors", "authors", "micro_citation",
        "nomenclatural_status",
    )


def checklist_appendix(rows: DataFrame, key: str = "source_id") -> DataFrame:
    """Per list, the unplaced names and then the deprecated names, each by name."""
    order = F.struct((F.col("role") == DEPRECATED).alias("section"), "name", F.col("catalogue_id").alias("cid"))
    columns = [F.col("role"), F.col("name"), F.col("catalogue_id")]
    lists, docs = ordered_lists(rows.filter(F.col("role").isin(UNPLACED, DEPRECATED)), key, order, columns)
    return lists.join(docs, "place").select(key, "seq", "role", "name", "catalogue_id")


def common_ancestor(cl: Checklists, rows: DataFrame, key: str = "source_id") -> DataFrame:
    """Per list, where the printed tree starts.

    Descending from the root through single children, the first node with more
    than one child (synonyms count as children); when the tree never branches,
    the deepest accepted node reached. Below the root the tree of a checklist
    is closed under "parent of", so that node is the shallowest branching node
    reached from the root, and no recursion is needed.
    """
    rows = by_document(rows, key)
    children = in_each_list(rows.filter(F.col("parent_id").isNotNull()).select("lists", F.col("parent_id").alias("_parent")), key)
    branching = children.groupBy(key, "_parent").agg(F.count(F.lit(1)).alias("_children")).where("_children > 1")
    lin = doc_lineage(cl).filter(F.col("rooted")).select(F.col("id").alias("_lid"), "depth")
    acc = rows.filter(F.col("role") == ACCEPTED).join(lin, F.col("doc_id") == F.col("_lid"))
    acc = in_each_list(acc.select("lists", "catalogue_id", "depth"), key)
    # few nodes of a list branch, and most of them lie high up: only the shallowest can be the start
    nodes = acc.join(
        branching, (acc[key] == branching[key]) & (F.col("catalogue_id") == F.col("_parent"))
    ).select(acc[key], "catalogue_id", "depth")
    branch = nodes.groupBy(key).agg(F.min_by("catalogue_id", "depth").alias("_branch"))
    deepest = acc.groupBy(key).agg(F.max(F.struct("depth", "catalogue_id")).alias("_deepest"))
    keys = in_each_list(rows.select("lists"), key).distinct()
    return keys.join(branch, key, "left").join(deepest, key, "left").select(
        key, F.coalesce("_branch", "_deepest.catalogue_id").alias("catalogue_id")
    )
