"""Small cases built by the tests themselves, including odd rows."""

import csv
import datetime as dt
import gzip
import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from sylvan.functions import text
from sylvan.operators.gates import check_not_shrunk, check_row_bounds, import_checklist, latest_snapshot, SnapshotError
from sylvan.operators.registry import normalize_registry
from sylvan.plans.numbering import with_global_seq, with_seq_within
from sylvan.sinks import files
from sylvan.sinks import snapshots as snap


def test_global_seq_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    rows = with_global_seq(df, [F.col("k").asc()], partitions=7).collect()
    assert sorted((r.seq, r.k) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_seq_within_groups(spark):
    df = spark.createDataFrame([(g, v) for g in (1, 2, 3) for v in range(g * 10)], "g int, v int")
    rows = with_seq_within(df, ["g"], [F.col("v").desc()]).collect()
    for r in rows:
        assert r.seq == r.g * 10 - r.v


def test_delimited_round_trip(spark, scratch):
    # Made-up rows with the awkward characters a CSV must carry.
    rows = [
        (1, 'quote " inside', "comma, here", "line\nbreak", "  edge spaces  ", "Øberg café"),
        (2, None, "", "pipe | and tab\t", '""', "plain"),
        (3, "x", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d string, e string")
    path = os.path.join(scratch, "out.csv.gz")
    n = files.write_delimited(df, path, compression="gzip", order=[F.col("id")])
    assert n == 3
    with gzip.open(path, "rt", encoding="utf-8", newline="") as fh:
        parsed = list(csv.reader(fh))
    assert parsed[0] == ["id", "a", "b", "c", "d", "e"]
    assert parsed[1] == ["1", 'quote " inside', "comma, here", "line\nbreak", "  edge spaces  ", "Øberg café"]
    back = files.read_delimited(spark, path, df.schema).orderBy("seq").collect()
    assert [tuple(r)[1:] for r in back] == [
        (1, 'quote " inside', "comma, here", "line\nbreak", "  edge spaces  ", "Øberg café"),
        (2, None, "", "pipe | and tab\t", '""', "plain"),
        (3, "x", None, None, None, None),
    ]


def test_plain_file_is_read_by_many_tasks(spark, scratch):
    # Made-up rows with quotes, line breaks and edge spaces at the borders of fields.
    rows = [(i, f'line\n"{i}"', None if i % 3 else "", f" end {i}\r") for i in range(1, 301)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = os.path.join(scratch, "out.csv")
    files.write_delimited(df, path, order=[F.col("id")])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        back = files.read_delimited(spark, path, df.schema)
        assert " csv" not in back._jdf.queryExecution().optimizedPlan().toString()  # Spark reads such a file in one task
        got = sorted(tuple(r) for r in back.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, *row) for i, row in enumerate(rows, start=1)]


def test_columns_that_only_serve_the_order_are_not_kept(spark):
    df = spark.createDataFrame([(g, v, "x" * v) for g in (1, 2) for v in range(5)], "g int, v int, text string")
    rows = with_seq_within(df, ["g"], [F.col("v").desc()], keep=["g", "text"])
    assert rows.columns == ["g", "text", "seq"] and all(r.seq == 5 - len(r.text) for r in rows.collect())


def test_human_size_rounds_half_even():
    assert files.human_size(1048576) == "1.00M"
    assert files.human_size(5242) == "0.00M"
    assert files.human_size(int(1048576 * 0.125)) == "0.12M"


def test_registry_cleaning(spark):
    raw = spark.createDataFrame(
        [
            ("1-1", "1753", "2020-01-02 03:04:05+01:00", "2021-01-01 00:00:00"),
            ("2-1", "", "", "2021-01-01 00:00:00+05:30"),
            ("3-1", "-5", "2020-01-02 03:04:05", ""),
            ("4-1", "1753?", None, None),
            ("5-1", " 1999", "2020-01-02 03:04:05", None),
            ("6-1", "[1820]", "2020-01-02 03:04:05", None),
        ],
        "id string, publication_year_i string, date_created_date string, date_last_modified_date string",
    )
    got = {r.id: r for r in normalize_registry(raw).collect()}
    assert [got[k].publication_year_i for k in ("1-1", "2-1", "3-1", "4-1", "5-1", "6-1")] == [1753, None, None, None, None, None]
    assert got["1-1"].date_created_date == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got["2-1"].date_created_date is None
    assert got["2-1"].date_last_modified_date == dt.datetime(2021, 1, 1)


def test_person_names_title_case(spark):
    df = spark.createDataFrame([("J.R. smith-jones",), ("  anna o'neil ",), ("Single",)], "n string")
    family, given = text.person_parts(F.col("n"))
    rows = df.select(family.alias("f"), given.alias("g")).collect()
    assert (rows[0].f, rows[0].g) == ("Smith-Jones", "J. R. ")
    assert (rows[1].f, rows[1].g) == ("O'Neil", "anna")
    assert (rows[2].f, rows[2].g) == ("Single", "")


def test_bare_doi(spark):
    df = spark.createDataFrame(
        [("HTTPS://DOI.ORG/10.1234/ABC",), ("https://doi.org/10.5/x.y",), ("https://example.org/10.1/z",), (None,)],
        "u string",
    )
    assert [r[0] for r in df.select(text.bare_doi(F.col("u"))).collect()] == ["10.1234/ABC", "10.5/x.y", None, None]


def test_trim_only_spaces(spark):
    df = spark.createDataFrame([("  nam-0000000001 ",), ("\tnam-1",)], "s string")
    assert [r[0] for r in df.select(text.trim_spaces(F.col("s"))).collect()] == ["nam-0000000001", "\tnam-1"]


def test_gates(spark):
    df = spark.range(10)
    assert [tuple(r) for r in check_not_shrunk(df, df.union(df)).collect()] == [(10, 20, False)]
    assert [tuple(r) for r in check_not_shrunk(df, None).collect()] == [(10, 0, True)]
    rows = check_row_bounds(df, [(0, F.col("rows")), (F.col("rows") + 1, F.col("rows") + 1)]).collect()
    assert [r.ok for r in rows] == [True, False]


def test_latest_snapshot_ignores_bad_stamps(spark):
    df = spark.createDataFrame(
        [("2025-03-31", "a"), ("2025-06-30", "b"), ("2025-6-30", "c"), ("latest", "d"), ("2025-02-30", "e")],
        "snapshot string, name_id string",
    )
    assert [r.name_id for r in latest_snapshot(df, dt.date(2025, 6, 30), True).collect()] == ["b"]
    try:
        latest_snapshot(df, dt.date(2025, 7, 1), True)
    except SnapshotError:
        pass
    else:
        raise AssertionError("a stale snapshot must fail")


def test_import_checklist_rejects_large_lists(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "source_id bigint, name_id string")
    incoming = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "z"), (2, "w")], "source_id bigint, name_id string")
    result, rejected = import_checklist(current, incoming, max_rows=2)
    assert sorted(tuple(r) for r in result.collect()) == [(1, "x"), (1, "x"), (2, "b"), (3, "c")]
    assert [tuple(r) for r in rejected.collect()] == [(2, 3)]


def test_failed_gate_keeps_published_snapshot(spark, scratch):
    first = spark.range(5)
    assert snap.publish_snapshot(first, scratch, "t", "2025-01-01", [snap.not_shrunk_check()])
    smaller = spark.range(3)
    assert not snap.publish_snapshot(smaller, scratch, "t", "2025-01-02", [snap.not_shrunk_check()])
    assert snap.read_published(spark, scratch, "t").count() == 5
    bigger = spark.range(8)
    assert snap.publish_snapshot(bigger, scratch, "t", "2025-01-03", [snap.not_shrunk_check()])
    assert snap.read_published(spark, scratch, "t").count() == 8
    assert spark.read.parquet(os.path.join(scratch, "t", "versions", "2025-01-01")).count() == 5


def test_latest_promotion_wins_when_clocks_go_back(spark, scratch, monkeypatch):
    times = iter([dt.datetime(2025, 10, 26, 2, 50), dt.datetime(2025, 10, 26, 2, 10)])
    clock = SimpleNamespace(datetime=SimpleNamespace(now=lambda: next(times)))
    monkeypatch.setattr(snap, "dt", clock)
    assert snap.publish_snapshot(spark.range(5), scratch, "t", "2025-10-25", [])
    assert snap.publish_snapshot(spark.range(6), scratch, "t", "2025-10-26", [])
    assert snap.read_published(spark, scratch, "t").count() == 6


def test_case_and_accent_insensitive_name_order(spark):
    from sylvan.operators.lookups import name_order

    df = spark.createDataFrame([("b",), ("Á",), ("a",), ("C",)], "n string")
    binary = [r.n for r in df.orderBy(name_order("n")).collect()]
    folded = [r.n for r in df.orderBy(name_order("n", "UNICODE_CI_AI"), "n").collect()]
    assert binary == ["C", "a", "b", "Á"]
    assert folded == ["a", "Á", "b", "C"] or folded == ["Á", "a", "b", "C"]


def test_safe_file_name(spark):
    df = spark.createDataFrame([("Source 1: a/b*c?",)], "s string")
    assert df.select(text.safe_file_name(F.col("s"))).first()[0] == "Source_1__a_b_c_"
