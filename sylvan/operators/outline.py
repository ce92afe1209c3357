"""Printed checklist tree: nesting marks and abbreviated genus names.

Each row needs its neighbours in path order. Rather than a window over a whole
list (one task per list, and one list can be most of the catalogue), rows are
numbered per list and read through windows over blocks of a list, which spread a
large list over many tasks. The names' texts join the rows after that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.operators.checklist import ACCEPTED, SYNONYM, ordered_lists

#: Rows of a list that one window covers.
BLOCK = 50_000
#: Fields of the documents that printed names need.
SHOWN_FIELDS = ("genus_string_s", "full_name_string_html_s", "citation_micro_s")


def _with_previous_and_next(df: DataFrame, key: str, **found: Callable[[Window], Column]) -> DataFrame:
    """Add columns that read the rows before and after in ``seq`` order.

    Each is made by a function of the window to read them through. A list is cut into blocks,
    and the rows at the border of two blocks are read by both.
    """
    block = lambda seq: F.floor(seq / BLOCK)
    own = block(F.col("seq"))
    read = df.withColumn("_block", F.explode(F.array_distinct(F.array(own, block(F.col("seq") - 1), block(F.col("seq") + 1)))))
    window = Window.partitionBy(key, "_block").orderBy("seq")
    return read.withColumns({name: make(window) for name, make in found.items()}).where(F.col("_block") == own).drop("_block")


def _slashes(path: Column) -> Column:
    return F.coalesce(F.regexp_count(path, F.lit("/")), F.lit(0))


def checklist_outline(rows: DataFrame, start: DataFrame, key: str = "source_id") -> DataFrame:
    """Rows of each printed tree with their nesting marks.

    ``rows`` is as for ``checklist_flat``; ``start`` gives each
    list's first printed node (``common_ancestor``). From that node on, in path
    order: ``depth`` counts levels below it, ``opens`` the levels opened before
    the row, ``closes`` the levels closed after it (the last row closes all, so
    the marks always balance), and ``syn_start``/``syn_end`` bracket each run of
    synonyms.
    """
    # a synonym carries its accepted name's path, so it stands between that name and the names below it
    is_synonym = F.col("role") == SYNONYM
    accepted = F.when(is_synonym, F.substring("doc.accepted_id_s", 1, 14)).otherwise(F.col("catalogue_id"))
    order = F.struct(
        F.split("doc.name_path_s", "/").alias("steps"), accepted.alias("accepted"), is_synonym.alias("is_synonym"),
        F.coalesce("doc.full_name_string_alpha_s", F.lit("")).alias("alpha"), F.col("catalogue_id").alias("cid"),
    )
    shown = F.struct(*(F.col(f"doc.{c}").alias(c) for c in SHOWN_FIELDS)).alias("doc")
    columns = [F.col("catalogue_id"), F.col("role"), F.col("rank"), _slashes(F.col("path")).alias("_level"), shown]
    lists, docs = ordered_lists(rows.filter(F.col("path").isNotNull()), key, order, columns, beside=["role", "_level"])
    starts = start.join(docs.select("catalogue_id", "place", F.col("_level").alias("_base")), "catalogue_id")
    starts = starts.join(lists.select(key, "place", F.col("seq").alias("_first")), [key, "place"]).select(key, "_base", "_first")
    tree = lists.join(F.broadcast(starts), key).where("seq >= _first").select(
        key, "place", "featured", (F.col("seq") - F.col("_first") + 1).alias("seq"), "role", (F.col("_level") - F.col("_base")).alias("depth")
    )
    beside = lambda value, missing: F.greatest(F.col("depth") - F.coalesce(value, F.lit(missing)), F.lit(0))
    is_syn = F.col("role") == SYNONYM
    marked = _with_previous_and_next(
        tree, key,
        opens=lambda w: beside(F.lag("depth").over(w), -1),
        closes=lambda w: beside(F.lead("depth").over(w), -1),
        syn_start=lambda w: is_syn & ~F.coalesce(F.lag("role").over(w) == SYNONYM, F.lit(False)),
        syn_end=lambda w: is_syn & ~F.coalesce(F.lead("role").over(w) == SYNONYM, F.lit(False)),
    )
    return marked.drop("role").join(docs.drop("_level"), "place").select(
        key, "seq", "catalogue_id", "role", "rank", "featured", "depth", "opens", "closes", "syn_start", "syn_end", "doc"
    )


def with_display_name(outline: DataFrame, key: str = "source_id") -> DataFrame:
    """Add ``display_name``: the name with the genus shortened to its initial where the reader has just seen it.

    Below genus rank the genus is shortened when the row is accepted or the
    previous row shows the same genus; a step up the tree forgets the previous
    genus. Every occurrence in the HTML name is replaced.
    """
    genus = F.col("doc.genus_string_s")
    same = lambda w: F.coalesce((F.col("depth") >= F.lag("depth").over(w)) & (F.lag(genus).over(w) == genus), F.lit(False))
    marked = _with_previous_and_next(outline, key, _same=same)
    shorten = genus.isNotNull() & (F.length(genus) > 1) & ((F.col("role") == ACCEPTED) | F.col("_same"))
    html = F.col("doc.full_name_string_html_s")
    short = F.concat(F.substring(genus, 1, 1), F.lit("."))
    return marked.withColumn("display_name", F.when(shorten, F.replace(html, genus, short)).otherwise(html)).drop("_same")


def abbreviate_genus(outline: DataFrame, key: str = "source_id") -> DataFrame:
    """The display names of an outline (see ``with_display_name``)."""
    return with_display_name(outline, key).select(key, "seq", "catalogue_id", "role", "depth", "display_name")
