"""Top-k selection within a task returns exactly the same pairs as a full sort."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reelkin.operators import blocks, tiles

# Cover exact ties, ties after rounding, and near-ties.
VALUES = st.sampled_from(
    [0.0, 0.0, -1.0, 1e-12, 4e-7, 0.25, 0.2500004, 0.2500006, 3.0, 1e12]
)
MATRICES = arrays(
    float, st.tuples(st.integers(1, 30), st.integers(1, 60)), elements=VALUES
)


def to_arrow_table(matrix: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "id": np.arange(len(matrix)),
            "indices": pa.array(
                [np.flatnonzero(row) for row in matrix], pa.list_(pa.int64())
            ),
            "values": pa.array(
                [row[row != 0] for row in matrix], pa.list_(pa.float64())
            ),
        }
    )


def brute_force_top_k(dots: np.ndarray, k: int) -> set[tuple[int, int]]:
    sort_keys = np.where(dots > 0, blocks.score_keys(dots, 6), -1)
    top_k_indices = np.argsort(-sort_keys, axis=1, kind="stable")[:, :k]
    return {
        (row, col)
        for row, cols in enumerate(top_k_indices)
        for col in cols
        if dots[row, col] > 0
    }


@settings(deadline=None, database=None)
@given(
    dots=MATRICES,
    k=st.sampled_from([0, 1, 2, 5, 2**31 - 1]),
    step=st.sampled_from([1, 10**6]),
)
def test_top_k_pairs_match_brute_force(dots, k, step):
    tile = tiles.Tile(
        to_arrow_table(dots),
        to_arrow_table(np.eye(dots.shape[1])),
        None,
        tiles.TileRules(),
    )

    def collect_pairs(reducer):
        return {
            pair
            for left, right, _ in reducer(tile, k, 0.0, 6)
            for pair in zip(left, right)
        }

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "STEP_VALUES", step)
        assert collect_pairs(tiles.best_per_left) == brute_force_top_k(dots, k)
        assert {
            pair[::-1] for pair in collect_pairs(tiles.best_per_right)
        } == brute_force_top_k(dots.T, k)
