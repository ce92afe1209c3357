import pytest

from compare import assert_same
from sylvan.jobs import registry
from sylvan.operators.sql import statement

SYNC = [
    "sync_watermarks",
    "incremental_sync",
    "full_reindex",
    "dependency_gated_sync",
    "portal_index_sync",
    "change_stream_latest",
    "taxon_values",
    "single_taxon_values",
]
GATES = ["check_row_bounds", "latest_snapshot", "placement_drift", "publish_snapshot", "backbone_snapshot_restore"]


@pytest.mark.parametrize("name", GATES)
def test_gates_match_duckdb(spark, sf01, odd, name):
    for tables in (sf01, odd):
        n = assert_same(getattr(registry, name)(spark, tables), tables, statement(name))
        assert n > 0
