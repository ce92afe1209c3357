"""Comparisons of the catalogue, and reading, checking and publishing again after changes."""

import os

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from sylvan.jobs import reconciliation
from sylvan.operators.registry import normalize_registry
from sylvan.operators.sql import statement
from sylvan.plans.components import connected_components
from sylvan.sinks import files, site, sitemaps


@pytest.mark.parametrize("name", ["basionym_conflicts", "registry_reconciliation", "match_name_list", "facet_species_counts"])
def test_matches_duckdb(spark, sf01, odd, name):
    for tables in (sf01, odd):
        assert_same(getattr(reconciliation, name)(spark, tables), tables, statement(name))


def test_species_are_not_copied_to_every_taxon_above_them(spark, sf001):
    counts = reconciliation.facet_species_counts(spark, sf001)
    assert "explode(ancestors" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert not counts.isEmpty()


def test_components_of_chains_loops_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(60, 59), (59, 58), (58, 60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 58: 58, 59: 58, 60: 58, **{k: 100 for k in range(100, 130)}}


def test_publishing_again_replaces_files(spark, scratch):
    rows = spark.range(5).select(F.col("id").cast("string").alias("value"))
    for n in (5, 3):
        files.write_delimited(rows.limit(n), f"{scratch}/list.csv")
        files.write_manifest(spark, [], scratch)
    assert spark.read.text(f"{scratch}/list.csv").count() == 4


def test_sitemaps_of_an_earlier_run_are_gone(spark, scratch):
    import datetime as dt

    def pages(n):
        return spark.range(n).select(
            (F.col("id") + 1).alias("page"), F.lit(1).alias("position"), F.concat(F.lit("https://x.example/"), "id").alias("loc"),
            F.lit("2025-06-01").cast("date").alias("lastmod"), F.lit("monthly").alias("changefreq"),
        )

    for n in (3, 2):
        sitemaps.write_sitemaps(pages(n), f"{scratch}/maps", "https://x.example", dt.date(2025, 6, 1))
    found = sitemaps.read_sitemaps(spark, f"{scratch}/maps").collect()
    assert sorted(r.loc for r in found if r.changefreq) == ["https://x.example/0", "https://x.example/1"]
    assert len(found) == 4
    assert sorted(os.listdir(site.current_folder(spark, f"{scratch}/maps"))) == ["sitemap_1.xml.gz", "sitemap_2.xml.gz", "sitemap_index.xml"]


def test_registry_times_do_not_depend_on_the_session_zone(spark):
    raw = spark.createDataFrame([("2020-03-29 02:30:00+01:00", "", "1999"), ("2020-13-01 00:00:00", "x", "1753?")], "date_created_date string, date_last_modified_date string, publication_year_i string")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        found = normalize_registry(raw).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [str(r.date_created_date) for r in found] == ["2020-03-29 02:30:00", "None"]
