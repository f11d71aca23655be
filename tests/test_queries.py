"""Test every catalog query against its DuckDB reference SQL, where available, and on empty tables."""

import pytest

from signalbox.plans.catalog import QUERIES
from tests.support import assert_matches_sql, get_reference_sql, write_tables


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), folder, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
