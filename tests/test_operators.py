"""Test the distributed operators against NumPy, using data far larger than the size limits."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from reelkin.operators import blocks
from reelkin.operators.components import connected_components
from reelkin.operators.dot_products import DotProducts
from reelkin.operators.projection import Projector
from reelkin.operators.vector_sums import sum_vectors
from reelkin.operators.vectors import Vectors
from reelkin.sources.scratch import materialize_with_count, get_scratch_root
from tests.helpers import collect_sorted_rows


def random_matrix(
    num_rows: int, num_columns: int, density: float, seed: int
) -> np.ndarray:
    """Return a random matrix of small integers, so products are exact and ties are common."""
    rng = np.random.default_rng(seed)
    mask = rng.random((num_rows, num_columns)) < density
    return np.where(mask, rng.integers(-1, 4, mask.shape), 0.0)


def make_entries_df(spark, matrix: np.ndarray):
    rows, columns = np.indices(matrix.shape).reshape(2, -1)
    return spark.createDataFrame(
        pd.DataFrame({"r": rows, "c": columns, "v": matrix.ravel()})
    )


def vectors_of(spark, matrix: np.ndarray, unit: bool = False) -> Vectors:
    return Vectors.pack(make_entries_df(spark, matrix), matrix.shape[1], unit)


def cells_of(matrix: np.ndarray, mask: np.ndarray) -> list[tuple]:
    return [
        (row, column, round(matrix[row, column], 6))
        for row, column in np.argwhere(mask)
    ]


def brute_force_top_k(dots: np.ndarray, k: int) -> list[tuple]:
    return sorted(
        (row, column, dots[row, column], rank)
        for row, order in enumerate(np.argsort(-dots, axis=1, kind="stable"))
        for rank, column in enumerate(order[:k], start=1)
        if dots[row, column] > 0
    )


@pytest.fixture
def short_steps(monkeypatch):
    """Force tasks to process tiles in small row batches, as they do for large tiles."""
    monkeypatch.setattr(blocks, "STEP_VALUES", 200)


@pytest.mark.usefixtures("short_steps")
@pytest.mark.parametrize("density", [0.06, 0.8])
class TestProducts:
    def test_left_right_products_match_numpy(self, spark, density):
        left = random_matrix(150, 30, density, 1)
        right = random_matrix(170, 30, density, 2)
        products = DotProducts(vectors_of(spark, left), vectors_of(spark, right))
        dots = left @ right.T
        assert collect_sorted_rows(products.above(2)) == cells_of(dots, dots > 2)
        assert products.above(-math.inf).count() == dots.size
        assert collect_sorted_rows(products.best(3)) == brute_force_top_k(dots, 3)
        right_top_k_df = products.best_per_right(2).select(
            "right_id", "left_id", "dot", "rank"
        )
        assert collect_sorted_rows(right_top_k_df) == brute_force_top_k(dots.T, 2)

    def test_self_join_top_k_matches_numpy(self, spark, density):
        matrix = random_matrix(200, 30, density, 3)
        dots = matrix @ matrix.T * (1 - np.eye(len(matrix)))
        assert collect_sorted_rows(
            DotProducts(vectors_of(spark, matrix)).best(2)
        ) == brute_force_top_k(dots, 2)


@pytest.mark.usefixtures("split_vectors")
class TestSeveralParts:
    def test_counts_pairs_above_thresholds(self, spark):
        matrix = random_matrix(40, 30, 0.3, 7)
        dots = np.triu(matrix @ matrix.T, 1)
        products = DotProducts(vectors_of(spark, matrix))
        expected = [(0, (dots > 0).sum()), (1, (dots > 5).sum())]
        assert collect_sorted_rows(products.count_above([0, 5])) == expected

    def test_output_is_pruned_within_tiles(self, spark):
        products = DotProducts(vectors_of(spark, np.ones((200, 30)), unit=True))
        assert (
            products.links(0.5).count() < 5 * 200
            and products.shortlist(1).count() < 5 * 200
        )

    def test_projection_matches_numpy(self, spark):
        matrix = random_matrix(20, 30, 0.8, 9)
        basis = random_matrix(30, 2, 1, 10)
        projected = collect_sorted_rows(
            Projector(vectors_of(spark, matrix)).project(basis)
        )
        assert projected == list(enumerate((matrix @ basis).tolist()))


def test_identical_vectors_form_one_component_with_few_edges(spark):
    identical_vectors = vectors_of(spark, np.ones((600, 3)), unit=True)
    edges_df = DotProducts(identical_vectors).links(0.5)
    assert edges_df.count() < 5 * 600
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 600)
    ]


def test_task_retry_does_not_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    materialized_df, count = materialize_with_count(
        spark.range(50_000).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert count == materialized_df.count() == 50_000


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
