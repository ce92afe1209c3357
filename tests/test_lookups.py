import pytest

from compare import assert_same
from sylvan.jobs import lookups as jobs
from sylvan.operators.sql import statement

QUERIES = [
    "external_id_lookup",
    "retired_id_lookup",
    "deprecated_names",
    "accepted_at_rank",
    "placed_names",
    "unplaced_names",
    "tree_preorder",
    "sitemap_pages",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_duckdb(spark, sf01, odd, name):
    for tables in (sf01, odd):
        n = assert_same(getattr(jobs, name)(spark, tables), tables, statement(name))
        assert n > 0
