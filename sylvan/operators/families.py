"""Per-family exports of the classification and their checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.lookups import NAME_ROW_COLUMNS, accepted_at_rank
from sylvan.operators.preorder import ACCEPTED_SLOT, preorder_keys
from sylvan.plans.numbering import with_seq_within
from sylvan.plans.storage import materialize
from sylvan.sources.tables import Backbone

LINK_COLUMNS = ["catalogue_id", "parent_catalogue_id", "basionym_catalogue_id"]


def family_rows(bb: Backbone, columns: Sequence[str] = NAME_ROW_COLUMNS) -> DataFrame:
    """Preorder rows of each accepted family's subtree, the family first, numbered per family.

    A row belongs to the family whose path key prefixes its own: the family
    itself, its descendants, their synonyms and the unplaced names under its
    genera. Columns: ``family_catalogue_id``, ``seq`` and ``columns`` of the names.
    """
    rows = preorder_keys(bb, columns).select("sort_key", *dict.fromkeys(["catalogue_id", *columns]))
    fams = accepted_at_rank(bb, "family").select(F.col("catalogue_id").alias("family_catalogue_id"))
    accepted = F.transform(F.filter("sort_key", lambda s: s["slot"] == ACCEPTED_SLOT), lambda s: s["catalogue_id"])
    under = rows.select("*", F.explode(accepted).alias("family_catalogue_id")).join(fams, "family_catalogue_id")
    order = [F.col("sort_key").asc(), F.col("catalogue_id").asc()]
    return with_seq_within(under, ["family_catalogue_id"], order, keep=["family_catalogue_id", *columns])


def check_links(rows: DataFrame) -> DataFrame:
    """Parent and basionym IDs cited by ``rows`` that are missing from its ``catalogue_id`` column.

    NULL links are not cited; an empty result means the export is closed.
    """
    rows, _ = materialize(rows.select(*LINK_COLUMNS), "name-links")
    cited = rows.select(
        "catalogue_id",
        F.inline(
            F.array(
                F.struct(F.lit("parent").alias("link"), F.col("parent_catalogue_id").alias("missing_id")),
                F.struct(F.lit("basionym").alias("link"), F.col("basionym_catalogue_id").alias("missing_id")),
            )
        ),
    ).filter(F.col("missing_id").isNotNull())
    # many names cite the same few IDs, so each ID is looked up once
    missing = cited.select("missing_id").distinct().join(rows.select(F.col("catalogue_id").alias("missing_id")), "missing_id", "left_anti")
    return cited.join(missing, "missing_id", "left_semi").select("catalogue_id", "link", "missing_id").distinct()
