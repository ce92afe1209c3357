"""Sitemap files: one gzip XML ``urlset`` per page and a ``sitemapindex`` of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.text import xml_escape, xml_unescape
from sylvan.sinks.site import current_folder, publish_site

URLSET_OPEN = '<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
INDEX_OPEN = '<sitemapindex xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
XML_DECL = '<?xml version="1.0" encoding="UTF-8"?>'
INDEX_FILE = "sitemap_index.xml"


def write_sitemaps(pages: DataFrame, root: str, base_url: str, release_date: dt.date) -> str:
    """Publish every page and the index under ``root``; earlier output is gone. Returns the folder of the files."""
    name = F.concat(F.lit("sitemap_"), F.col("page").cast("string"), F.lit(".xml.gz"))
    day = release_date.isoformat()
    urls = pages.select(
        name.alias("file"), "position",
        F.concat(
            F.lit("<url><loc>"), xml_escape(F.col("loc")), F.lit("</loc><lastmod>"), F.date_format("lastmod", "yyyy-MM-dd"),
            F.lit("</lastmod><changefreq>"), F.col("changefreq"), F.lit("</changefreq></url>"),
        ).alias("value"),
    )
    known = pages.select("page").distinct()
    address = F.concat(F.lit(base_url.rstrip("/") + "/"), name)
    listed = known.select(
        F.lit(INDEX_FILE).alias("file"), F.col("page").cast(pages.schema["position"].dataType).alias("position"),
        F.concat(F.lit("<sitemap><loc>"), xml_escape(address), F.lit(f"</loc><lastmod>{day}</lastmod></sitemap>")).alias("value"),
    )
    frames = known.select(name.alias("file"), F.lit(f"{XML_DECL}\n{URLSET_OPEN}").alias("head"), F.lit("</urlset>").alias("foot"))
    index = pages.sparkSession.createDataFrame([(INDEX_FILE, f"{XML_DECL}\n{INDEX_OPEN}", "</sitemapindex>")], frames.schema)
    return publish_site(root, day, urls.unionByName(listed), [F.col("position")], frames.unionByName(index))


def read_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    """Every URL of every published page, then every page listed in the index.

    Columns ``(file, loc, lastmod, changefreq)``; index rows have the index
    file's name and no change frequency.
    """
    lines = spark.read.text(current_folder(spark, root))
    field = lambda tag: F.regexp_extract("value", f"<{tag}>(.*)</{tag}>", 1)
    return lines.where(F.col("value").startswith("<url>") | F.col("value").startswith("<sitemap>")).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"), xml_unescape(field("loc")).alias("loc"),
        F.to_date(field("lastmod")).alias("lastmod"), F.when(F.col("value").startswith("<url>"), field("changefreq")).alias("changefreq"),
    )
