"""Tests that compare each query row by row with its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from casemart.analytics import sql as analytics_sql
from casemart.catalog import QUERIES
from casemart.plans import sql as batch_sql
from casemart.streaming import sql as streaming_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_duckdb,
    sample_data_dir,
    session_settings,
    write_data_folder,
)

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (batch_sql, analytics_sql, streaming_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, awkward_data, tmp_path_factory):
    """Return a completed future per selected query. Small data lets comparisons run in parallel."""
    data_dir = {
        "sample": sample_data_dir("sf0.01"),
        "awkward": awkward_data,
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }[request.param]

    def compare(name):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_duckdb(SQL_STATEMENTS[name], data_dir)
        )

    selected_queries = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    conf = LARGE_DATA_CONF if request.param == "awkward" else {}
    with session_settings(spark, conf), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
