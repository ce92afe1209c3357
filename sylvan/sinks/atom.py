"""Atom change feeds, one file per feed, and the catalogue of feeds.

Every change goes to three feeds: its order and family, its order, and the
global one; a missing order or family is called ``unplaced``. A feed's file is
``feeds/<order>/<family>.xml``; ``index.html`` links to all of them. A run writes
the feeds with new entries, and empty ones where a known order or family has
none yet; all others stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.text import safe_file_name, xml_escape, xml_unescape
from sylvan.functions.time import iso_z
from sylvan.plans.storage import materialize
from sylvan.sinks.site import current_files, current_folder, publish_site
from sylvan.sinks.sitemaps import XML_DECL

UNPLACED = "unplaced"
ALL = "all"
ATOM_NS = "http://www.w3.org/2005/Atom"
CATALOGUE = "index.html"


def feed_file(group: Column, name: Column) -> Column:
    """The address of a feed."""
    return F.concat(F.lit("feeds/"), safe_file_name(group), F.lit("/"), safe_file_name(name), F.lit(".xml"))


def feed_keys(changes: DataFrame) -> DataFrame:
    """Each changed name once per feed, with ``feed_group`` and ``feed_name`` of the feed.

    A name listed under several families still gives one entry per feed.
    """
    o = F.coalesce(F.col("order"), F.lit(UNPLACED))
    f = F.coalesce(F.col("family"), F.lit(UNPLACED))
    feeds = F.array(
        F.struct(o.alias("feed_group"), f.alias("feed_name")),
        F.struct(o.alias("feed_group"), o.alias("feed_name")),
        F.struct(F.lit(ALL).alias("feed_group"), F.lit(ALL).alias("feed_name")),
    )
    keyed = changes.select("*", F.inline(F.array_distinct(feeds)))
    return keyed.dropDuplicates(["feed_group", "feed_name", "catalogue_id"])


def _text(c: Column) -> Column:
    """Escaped text on one line: newlines become character references."""
    return F.replace(F.replace(xml_escape(F.coalesce(c, F.lit(""))), F.lit("\r"), F.lit("&#13;")), F.lit("\n"), F.lit("&#10;"))


def entry_line(base_url: str) -> Column:
    link = F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("catalogue_id"))
    title = F.concat_ws(" ", F.col("name_alpha"), F.col("authors"))
    return F.concat(
        F.lit("<entry><title>"), _text(title),
        F.lit('</title><link href="'), xml_escape(link),
        F.lit('"/><id>'), xml_escape(link),
        F.lit("</id><published>"), iso_z(F.col("created")),
        F.lit("</published><updated>"), iso_z(F.col("modified")),
        F.lit("</updated><author><name>"), _text(F.col("user_name")),
        F.lit("</name><uri>"), _text(F.col("user_orcid")),
        F.lit('</uri></author><content type="text">'), _text(F.col("change_log")),
        F.lit("</content></entry>"),
    )


def feed_frames(feeds: DataFrame, as_of: dt.datetime, base_url: str) -> DataFrame:
    """The first and last lines of each feed (``feed_group``, ``feed_name``), for ``write_named``."""
    group, name = F.col("feed_group"), F.col("feed_name")
    title = F.when(group == ALL, "All changes").otherwise(F.concat(F.lit("Changes in "), group, F.lit(" / "), name))
    file = feed_file(group, name)
    head = F.concat(
        F.lit(f'{XML_DECL}\n<feed xmlns="{ATOM_NS}"><title>'), _text(title), F.lit("</title><id>"),
        xml_escape(F.concat(F.lit(base_url.rstrip("/") + "/"), file)), F.lit(f"</id><updated>{as_of:%Y-%m-%dT%H:%M:%SZ}</updated>"),
    )
    return feeds.select(file.alias("file"), head.alias("head"), F.lit("</feed>").alias("foot"))


def publish_feeds(changes: DataFrame, index: DataFrame, root: str, as_of: dt.datetime, base_url: str) -> DataFrame:
    """Publish the feeds of ``changes`` and the catalogue page under ``root``; entries stand newest first.

    ``index`` is ``order_family_index``. Returns the catalogue as it was before
    this run made empty feeds, with those of ``changes`` in place.
    """
    spark = changes.sparkSession
    keyed = feed_keys(changes)
    entries = keyed.select(
        feed_file(F.col("feed_group"), F.col("feed_name")).alias("file"), "modified", F.col("catalogue_id").alias("item"),
        entry_line(base_url).alias("value"),
    )
    changed = keyed.select("feed_group", "feed_name").distinct()
    present = current_files(spark, root).select("file").unionByName(changed.select(feed_file(F.col("feed_group"), F.col("feed_name")).alias("file")))
    catalog, _ = materialize(feed_catalog(index, present.distinct()), "feed-catalog")
    missing = catalog.where("needs_empty_feed").select(F.col("order").alias("feed_group"), F.col("family").alias("feed_name"))
    frames = feed_frames(changed.unionByName(missing), as_of, base_url)
    every = frames.select("file").unionByName(present).unionByName(catalog.select(feed_file(F.col("order"), F.col("family")).alias("file")))
    every = every.where(F.col("file").startswith("feeds/")).distinct()
    shown = F.regexp_extract("file", r"feeds/(.*)\.xml", 1)
    links = every.select(
        F.lit(CATALOGUE).alias("file"), F.lit(None).cast("timestamp_ntz").alias("modified"), shown.alias("item"),
        F.concat(F.lit('<li><a href="'), xml_escape(_href(F.col("file"))), F.lit('">'), xml_escape(shown), F.lit("</a></li>")).alias("value"),
    )
    page = ('<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>Change feeds</title></head><body><ul>', "</ul></body></html>")
    frames = frames.unionByName(spark.createDataFrame([(CATALOGUE, *page)], frames.schema))
    publish_site(root, f"{as_of:%Y-%m-%d}", entries.unionByName(links), [F.col("modified").desc(), F.col("item")], frames, keep_others=True)
    return catalog


def _href(address: Column) -> Column:
    """An address as a link: percent-encoded, with its slashes."""
    return F.replace(F.replace(F.url_encode(address), F.lit("%2F"), F.lit("/")), F.lit("+"), F.lit("%20"))


def read_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """``(feed, catalogue_id, modified)`` of every entry in every published feed."""
    lines = spark.read.option("recursiveFileLookup", "true").text(f"{current_folder(spark, root)}/feeds")
    field = lambda tag: F.regexp_extract("value", f"<{tag}>(.*?)</{tag}>", 1)
    return lines.where(F.col("value").startswith("<entry>")).select(
        F.url_decode(F.regexp_extract(F.input_file_name(), r"/feeds/([^/]+/[^/]+)\.xml$", 1)).alias("feed"),
        F.regexp_extract(xml_unescape(field("id")), r"([^/]+)$", 1).alias("catalogue_id"),
        F.to_timestamp_ntz(field("updated"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).alias("modified"),
    )


def feed_catalog(index: DataFrame, present: DataFrame) -> DataFrame:
    """A feed for every known (order, family) pair and every order, and whether it must be created empty.

    ``index`` is ``order_family_index``; ``present`` has the addresses (``file``) of the feeds that exist.
    """
    o = F.coalesce(F.col("order"), F.lit(UNPLACED))
    fam = index.select(o.alias("order"), F.coalesce(F.col("family"), F.lit(UNPLACED)).alias("family"))
    feeds = fam.unionByName(index.select(o.alias("order"), o.alias("family"))).distinct()
    feeds = feeds.select(F.concat_ws("/", "order", "family").alias("feed"), "order", "family", feed_file(F.col("order"), F.col("family")).alias("file"))
    return feeds.join(present.select("file", F.lit(True).alias("_have")), "file", "left").select(
        "feed", "order", "family", F.col("_have").isNull().alias("needs_empty_feed")
    )
