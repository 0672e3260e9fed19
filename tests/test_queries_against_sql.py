"""Test that each query with reference SQL returns the same rows as running that SQL in DuckDB."""

import pytest

from reelkin.plans.catalogue import get_query_sql
from tests.helpers import (
    QUERIES,
    assert_same_table,
    run_cases_concurrently,
    run_sql,
    get_selected_cases,
)

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="class")
def check(request, spark, data_dirs):
    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    results = run_cases_concurrently(
        run_query, get_selected_cases(request, "name", "data")
    )

    def assert_matches_sql(name, data):
        expected = run_sql(get_query_sql(QUERIES[name]), data_dirs[data])
        assert_same_table(results[name, data].result(), expected)

    return assert_matches_sql


@pytest.mark.parametrize("data", ["sf0.001", "odd", "awkward", "empty"])
class TestUsualLimits:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_result_matches_reference_sql(self, check, name, data):
        check(name, data)
