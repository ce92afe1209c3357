import pytest
from sylvan.jobs import families, feeds, registry

QUERIES = [
    (feeds, "change_feed_publish"),
    (families, "check_links"),
    (registry, "registry_snapshot"),
]


def test_feed_catalog_marks_missing_feeds(spark, sf01):
    rows = feeds.feed_catalog(spark, sf01).collect()
    assert rows and all(r.feed == f"{r.order}/{r.family}" for r in rows)
    assert any(not r.needs_empty_feed for r in rows)


def test_fresh_family_exports_are_skipped(spark, sf001, scratch):
    import datetime as dt

    from sylvan.sources.tables import scan_backbone

    bb = scan_backbone(spark, sf001)
    folder = f"{scratch}/families"
    assert families.write_family_partitions(bb, folder) == []
    written = families.read_family_partitions(spark, folder)
    fams = {r[0] for r in written.select(families.FAMILY_KEY).distinct().collect()}
    before = written.count()
    assert fams
    skipped = families.write_family_partitions(bb, folder, max_age=dt.timedelta(hours=6))
    assert set(skipped) == fams
    assert families.write_family_partitions(bb, folder, max_age=dt.timedelta(0)) == []
    assert families.read_family_partitions(spark, folder).count() == before


def test_feeds_are_atom(spark, sf001, scratch):
    from xml.etree import ElementTree

    from sylvan.sinks import site

    feeds.publish_change_feeds(spark, sf001, scratch)
    atom = "{http://www.w3.org/2005/Atom}"
    for row in site.current_files(spark, scratch).where("file like '%.xml'").collect():
        root = ElementTree.parse(row.path).getroot()
        times = [x.findtext(f"{atom}updated") for x in root.findall(f"{atom}entry")]
        assert root.tag == f"{atom}feed" and len(times) == row.rows and times == sorted(times, reverse=True)
