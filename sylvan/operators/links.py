"""Dead links between the documents of the portal index and the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a document cites: kind of link, field of its body, kinds of documents with that field.
CITATIONS = (
    ("name", "name", ("score", "snippet", "taxon")),
    ("source", "source", ("score", "snippet", "facet_source", "snippet_source")),
    ("value", "value", ("score",)),
    ("value", "facet_value", ("facet_source",)),
)


def _cited(body: Column) -> Column:
    """Everything a body cites, as (link, missing) pairs."""
    single = [
        F.when(F.col("kind").isin(*kinds), F.struct(F.lit(link).alias("link"), F.try_variant_get(body, f"$.{field}", "string").alias("missing")))
        for link, field, kinds in CITATIONS
    ]
    values = F.when(F.col("kind") == "taxon", F.try_variant_get(body, "$.values", "array<string>"))
    several = F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda x: F.struct(F.lit("value").alias("link"), x.alias("missing")))
    return F.concat(F.array(*single), several)


def broken_links(index: DataFrame, docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Index documents that cite a name, data source or facet value that does not exist.

    ``index`` holds ``kind``, ``id`` and ``body`` (JSON) of the documents as they
    stand. One row per document and thing: ``kind``, ``id``, ``link`` (``name``,
    ``source`` or ``value``) and ``missing``, what is cited. A body that is no
    JSON object gives one row with link ``body``. Absent and null fields cite nothing.
    """
    read = index.select("kind", "id", F.try_parse_json("body").alias("body"))
    is_object = F.coalesce(F.schema_of_variant("body").startswith("OBJECT"), F.lit(False))
    unreadable = read.where(~is_object).select("kind", "id", F.lit("body").alias("link"), F.lit(None).cast("string").alias("missing"))
    cited = read.where(is_object).select("kind", "id", F.inline(_cited(F.col("body")))).where("missing IS NOT NULL").distinct()
    existing = (
        docs.select(F.lit("name").alias("link"), F.col("name_id_s").alias("missing"))
        .unionByName(sources.select(F.lit("source").alias("link"), F.col("id").cast("string").alias("missing")))
        .unionByName(sources.select(F.lit("value").alias("link"), F.explode(F.col("facet_values.id").cast("array<string>")).alias("missing")))
    )
    return cited.join(existing, ["link", "missing"], "left_anti").select("kind", "id", "link", "missing").unionByName(unreadable)
