"""The backbone read over JDBC from an embedded, in-memory Derby database (no server)."""

from pyspark.sql import functions as F

from sylvan.sources.tables import BACKBONE_TABLES, read_table, scan_backbone_jdbc

URL = "jdbc:derby:memory:backbone;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_backbone_over_jdbc(spark, sf001):
    for table in BACKBONE_TABLES:
        df = read_table(spark, sf001, table)
        for name, kind in df.dtypes:
            if kind == "timestamp_ntz":
                df = df.withColumn(name, F.col(name).cast("timestamp"))
        df.write.jdbc(URL, table.upper(), mode="overwrite", properties=PROPS)
    bb = scan_backbone_jdbc(spark, URL, {t: t.upper() for t in BACKBONE_TABLES}, partitions=3, properties=PROPS)
    for table, df in zip(BACKBONE_TABLES, (bb.names, bb.identifiers, bb.placements, bb.nodes, bb.editors)):
        assert df.rdd.getNumPartitions() == 3
        want = read_table(spark, sf001, table)
        assert df.count() == want.count()
        assert sorted(r[0] for r in df.select("id").collect()) == sorted(r[0] for r in want.select("id").collect())
