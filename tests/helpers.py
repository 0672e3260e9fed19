"""Test helpers for building small DataFrames and comparing results."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelkin.plans.catalogue import all_queries
from reelkin.sources.tables import SCHEMAS

QUERIES = all_queries()


def make_watches_df(
    spark: SparkSession, baskets: Mapping[int, Sequence[int]]
) -> DataFrame:
    pairs = [(user, movie) for user, movies in baskets.items() for movie in movies]
    return spark.createDataFrame(pairs, "user_id bigint, movie_id bigint")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect and sort the rows, rounding doubles to six decimal places."""
    return sorted(
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match within float tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_column(actual: pa.Array, expected: pa.Array, name: str) -> None:
    if pa.types.is_list(actual.type):
        assert actual.value_lengths() == expected.value_lengths(), name
        actual = actual.flatten()
        expected = expected.flatten()
    if pa.types.is_timestamp(actual.type):
        expected = expected.cast(actual.type)
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        assert actual.is_null() == expected.is_null(), name
        values = actual.drop_null(), expected.drop_null()
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-12, equal_nan=False, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def get_selected_cases(
    request: pytest.FixtureRequest, *param_names: str
) -> list[tuple]:
    """Return the values of the named parameters for each selected test in the requesting class."""
    tests = [test for test in request.session.items if test.cls is request.cls]
    return [tuple(test.callspec.params[name] for name in param_names) for test in tests]


def run_cases_concurrently(
    func: Callable, cases: Iterable[tuple]
) -> dict[tuple, Future]:
    """Run ``func(*case)`` to completion for all cases, in threads as small Spark jobs mostly wait."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, *case) for case in dict.fromkeys(cases)}
