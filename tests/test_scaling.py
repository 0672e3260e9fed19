"""Disk and memory usage scale with the data size, and the optimizations involved do not change results."""

import math
import time
import tracemalloc
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from reelkin.operators import grid, strips, tiles, vector_sums
from reelkin.operators.blocks import DenseChunk, with_memory_release
from reelkin.operators.components import connected_components
from reelkin.operators.dot_products import DotProducts
from reelkin.operators.vectors import Vectors
from reelkin.recommender import co_watching, scoring
from reelkin.recommender.model import Model
from reelkin.session import ARROW_BATCH_BYTES
from tests.helpers import collect_sorted_rows, make_watches_df
from tests.test_operators import (
    brute_force_top_k,
    cells_of,
    make_entries_df,
    random_matrix,
    vectors_of,
)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(grid, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(grid, "BLOCK_VECTORS", 12)


@pytest.fixture
def copies(monkeypatch) -> list[int]:
    """Record the minimum vector replication factor of each block-to-tile shuffle."""
    replication_factors = [0]
    original_tiles = grid.Grid.tiles

    def tiles_spy(grid_plan, *sides):
        replication_factors.append(min(grid_plan.left_copies, grid_plan.right_copies))
        return original_tiles(grid_plan, *sides)

    monkeypatch.setattr(grid.Grid, "tiles", tiles_spy)
    return replication_factors


@pytest.mark.usefixtures("small_blocks")
def test_multi_block_dot_products_limit_replication(spark, copies, monkeypatch):
    monkeypatch.setattr(strips, "STRIP_BLOCKS", 3)
    left = random_matrix(70, 20, 0.4, 1)
    right = random_matrix(40, 20, 0.9, 2)
    pair_mask = random_matrix(70, 40, 0.2, 3)
    dots = left @ right.T
    pairs = make_entries_df(spark, pair_mask).filter("v != 0").drop("v")
    products = DotProducts(vectors_of(spark, left), vectors_of(spark, right))
    assert collect_sorted_rows(products.skipping(pairs).best(3)) == brute_force_top_k(
        dots * (pair_mask == 0), 3
    )
    assert collect_sorted_rows(products.only(pairs).above()) == cells_of(
        dots, (dots > 0) & (pair_mask != 0)
    )
    assert max(copies) <= 2


@pytest.mark.parametrize("held_pairs", [4, 1000])
def test_top_k_merges_across_tiles_regardless_of_id_order(monkeypatch, held_pairs):
    monkeypatch.setattr(tiles, "_HELD_PAIRS", held_pairs)
    dots = random_matrix(6, 40, 1, 4)
    ids = np.arange(6)
    candidates = (
        (ids, np.full(6, column), dots[:, column]) for column in reversed(range(40))
    )
    merged = tiles.merge_best(
        candidates, pa.table({"id": ids}), np.full(6, -math.inf), 3, 6
    )
    merged_pairs = {pair for columns in merged for pair in zip(*columns)}
    assert merged_pairs >= {row[:3] for row in brute_force_top_k(dots, 3)}


@pytest.fixture
def stored_entries(monkeypatch) -> list[int]:
    """Record the entry count of each materialized vector table."""
    entry_counts = []
    original_from_rows = Vectors.from_rows

    def from_rows_spy(*args):
        vectors = original_from_rows(*args)
        entry_counts.append(vectors.entry_count)
        return vectors

    monkeypatch.setattr(Vectors, "from_rows", from_rows_spy)
    return entry_counts


def test_explanations_do_not_replicate_user_vectors_per_movie(spark, stored_entries):
    baskets = {
        user: [(user + offset) % 12 for offset in range(6)] for user in range(30)
    }
    model = Model.train(make_watches_df(spark, baskets))
    recommendations = scoring.recommend_users(model)
    stored_entries.clear()
    assert (
        scoring.explain_recommendations(model, recommendations, 3).count() == 30 * 5 * 3
    )
    assert max(stored_entries) == model.user_vectors.entry_count


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("bound", [-math.inf, 0.0])
def test_full_ranking_avoids_per_pair_shuffle(spark, capsys, bound):
    left = random_matrix(130, 10, 0.3, 8)
    right = random_matrix(50, 10, 0.6, 9)
    dots = left @ right.T
    ranked = DotProducts(vectors_of(spark, left), vectors_of(spark, right)).ranked(
        bound
    )
    assert collect_sorted_rows(ranked) == sorted(
        (row, column, dots[row, column], rank)
        for row, order in enumerate(np.argsort(-dots, axis=1, kind="stable"))
        for rank, column in enumerate(order, start=1)
        if dots[row, column] > bound
    )
    ranked.explain()
    assert "hashpartitioning(left_id" not in capsys.readouterr().out


def test_normalization_does_not_materialize_second_copy(spark, stored_entries):
    unit_vectors = vectors_of(
        spark, np.array([[3.0, 4.0], [0.0, 0.0], [0.0, -2.0]])
    ).at_unit_length()
    assert collect_sorted_rows(unit_vectors.entries()) == [
        (0, 0, 0.6),
        (0, 1, 0.8),
        (2, 1, -1.0),
    ]
    assert stored_entries == [3]


def test_score_movies_avoids_shuffling_neighbour_movie_rows(spark, capsys):
    cosines = np.abs(random_matrix(9, 20, 0.5, 10))
    weights = np.abs(random_matrix(20, 8, 0.4, 11))
    neighbours = (
        make_entries_df(spark, cosines)
        .filter("v > 0")
        .toDF("user_id", "neighbour_id", "cosine")
    )
    cells = (
        make_entries_df(spark, weights)
        .filter("v > 0")
        .toDF("user_id", "movie_id", "weight")
    )
    scores = scoring.score_movies(neighbours, cells)
    expected = cosines @ weights
    assert collect_sorted_rows(scores) == cells_of(expected, expected > 0)
    scores.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [120, 132])
def test_multi_block_search_limits_candidate_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(grid, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(grid, "BLOCK_VECTORS", 12)
    matrix = random_matrix(rows, 12, 0.7, 12)
    dots = matrix @ matrix.T * (1 - np.eye(rows))
    products = DotProducts(vectors_of(spark, matrix))
    assert collect_sorted_rows(products.best(2)) == brute_force_top_k(dots, 2)
    assert products.shortlist(2).count() < 3 * 2 * rows


def test_max_size_tile_has_bounded_peak_memory():
    entries_per_vector = grid.BLOCK_ENTRIES // grid.BLOCK_VECTORS
    offsets = np.arange(0, grid.BLOCK_ENTRIES + 1, entries_per_vector, dtype=np.int32)
    block = pa.table(
        {
            "id": np.arange(grid.BLOCK_VECTORS),
            "indices": pa.ListArray.from_arrays(
                offsets, np.arange(grid.BLOCK_ENTRIES) % 9973
            ),
            "values": pa.ListArray.from_arrays(offsets, np.ones(grid.BLOCK_ENTRIES)),
        }
    )
    tracemalloc.start()
    try:
        next(tiles.Tile(block, block.slice(0), None, tiles.TileRules()).slabs())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 128 * 2**20


@pytest.mark.usefixtures("small_blocks")
def test_edges_are_merged_locally_within_each_strip(spark):
    edges = DotProducts(vectors_of(spark, np.ones((120, 3)), unit=True)).links(0.5)
    assert edges.count() < 7 * 120
    assert collect_sorted_rows(connected_components(edges)) == [
        (node, 0) for node in range(1, 120)
    ]


def test_similar_movie_partitions_scale_with_candidate_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(co_watching, "TASK_OFFERS", 10)
    cells = spark.range(50).selectExpr(
        "id as user_id", "0L as movie_id", "1d as weight"
    )
    similar_movies = spark.range(1, 3).selectExpr(
        "0L as movie_id", "id as similar_id", "1 / id as cosine"
    )
    recommendations = co_watching.recommend_from_similar(cells, similar_movies)
    assert collect_sorted_rows(recommendations) == [
        (user, n, 1 / n, n) for user in range(50) for n in (1, 2)
    ]
    recommendations.explain()
    assert ", 15), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_shared_vectors_are_not_shuffled_to_every_sum_block(spark, monkeypatch):
    monkeypatch.setattr(vector_sums, "SUM_CELLS", 50)
    monkeypatch.setattr(vector_sums, "SHARD_ENTRIES", 1000)
    shuffled_row_counts = []
    original_sum_tiles = vector_sums._sum_tiles

    def sum_tiles_spy(terms, *args):
        shuffled_row_counts.append(terms.count())
        return original_sum_tiles(terms, *args)

    monkeypatch.setattr(vector_sums, "_sum_tiles", sum_tiles_spy)
    weights = random_matrix(25, 300, 0.6, 13)
    matrix = random_matrix(300, 10, 0.6, 14)
    weights_df = make_entries_df(spark, weights).filter("v != 0")
    expected = weights @ matrix
    sums = vector_sums.sum_vectors(weights_df, vectors_of(spark, matrix), 25)
    assert collect_sorted_rows(sums.entries()) == cells_of(expected, expected != 0)
    assert sum(shuffled_row_counts) < len(matrix)


def test_sum_of_twenty_million_entries_is_sharded(spark, monkeypatch):
    shard_counts = []
    original_sum_stored = vector_sums._sum_stored

    def sum_stored_spy(weights, vectors, blocks, shard_count, keep):
        shard_counts.append(shard_count)
        return original_sum_stored(weights, vectors, blocks, shard_count, keep)

    monkeypatch.setattr(vector_sums, "_sum_stored", sum_stored_spy)
    weights = random_matrix(8, 30, 0.6, 15)
    matrix = random_matrix(30, 10, 0.6, 16)
    weights_df = make_entries_df(spark, weights).filter("v != 0")
    expected = weights @ matrix
    large_vectors = replace(
        vectors_of(spark, matrix), dimension=10_000, entry_count=20_000_000
    )
    sums = vector_sums.sum_vectors(weights_df, large_vectors, 5000)
    assert collect_sorted_rows(sums.entries()) == cells_of(expected, expected != 0)
    assert shard_counts == [2]


def test_tile_returns_pairs_in_small_batches():
    block = pa.table(
        {"id": np.arange(1500), "indices": [[0]] * 1500, "values": [[1.0]] * 1500}
    )
    schema = pa.schema(
        {"group": "int64", "left_id": "int64", "right_id": "int64", "dot": "double"}
    )
    tile_fn = tiles.make_tile_function(
        partial(tiles.pairs_above, bound=0.0), tiles.TileRules(), False, schema
    )
    pairs = tile_fn(tuple(pa.array([0, 7, 0, 0])), block, block)
    assert pairs.num_rows == 1500**2 and pairs["group"].unique().to_pylist() == [7]
    assert max(batch.nbytes for batch in pairs.to_batches()) < 12 * 2**20


def measure_peak_bytes(fn) -> int:
    tracemalloc.start()
    try:
        fn()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_expanding_accumulator_does_not_double_memory():
    initial_ids = np.arange(1, 3000)
    all_ids = np.arange(3001)

    def expand_and_verify():
        sums = DenseChunk(
            0, initial_ids, initial_ids, np.outer(initial_ids, initial_ids + 0.5)
        )
        sums = vector_sums._expand_accumulator(sums, all_ids, all_ids)
        assert not sums.values[[0, -1]].any() and not sums.values[:, [0, -1]].any()
        assert all(
            (sums.values[row, 1:-1] == row * (initial_ids + 0.5)).all()
            for row in initial_ids
        )

    assert measure_peak_bytes(expand_and_verify) < 1.2 * 8 * len(all_ids) ** 2


def test_worker_releases_memory_after_task_drops_references(monkeypatch):
    bytes_at_release = []
    monkeypatch.setattr(
        "reelkin.operators.blocks.release_memory",
        lambda: bytes_at_release.append(tracemalloc.get_traced_memory()[0]),
    )

    def run_task():
        sums = np.ones(1 << 22)
        yield sums.sum()

    results = []
    assert (
        measure_peak_bytes(lambda: results.extend(with_memory_release(run_task())))
        > 2**25
    )
    assert results == [1 << 22]
    assert len(bytes_at_release) == 2 and max(bytes_at_release) < 2**20


@pytest.fixture
def batch_bytes(spark):
    """Unset the session's Arrow batch size limit and return a getter for its current value."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(config_key)
    return partial(spark.conf.get, config_key, None)


def test_sum_vectors_always_limits_arrow_batch_size(spark, batch_bytes):
    vector_sums.sum_vectors(
        make_entries_df(spark, np.eye(3)), vectors_of(spark, np.eye(3)), 3
    )
    assert batch_bytes() == str(ARROW_BATCH_BYTES)


@pytest.mark.usefixtures("small_blocks")
def test_right_side_is_split_into_bounded_blocks_without_shuffle(spark, monkeypatch):
    left = random_matrix(70, 20, 0.4, 17)
    right = random_matrix(60, 20, 0.9, 18)
    right[::3] = 0
    left_vectors = vectors_of(spark, left)
    right_vectors = vectors_of(spark, right)
    shuffled_dfs = []
    original_by_block = strips._by_block

    def by_block_spy(rows, count):
        shuffled_dfs.append(rows)
        return original_by_block(rows, count)

    monkeypatch.setattr(strips, "_by_block", by_block_spy)
    assert collect_sorted_rows(
        DotProducts(left_vectors, right_vectors).best(3)
    ) == brute_force_top_k(left @ right.T, 3)
    assert shuffled_dfs == [left_vectors.rows]
    (blocks,) = right_vectors.stored_blocks.values()
    blocks = [
        strips._deserialize_table(serialized)
        for serialized in blocks.toArrow()["vectors"]
    ]
    assert sorted(np.concatenate([block["id"] for block in blocks])) == list(range(60))
    assert max(map(len, blocks)) <= grid.BLOCK_VECTORS
    assert (
        max(len(block["values"].chunk(0).values) for block in blocks)
        < grid.BLOCK_ENTRIES + 20
    )


def check_sums_with_large_input_plan(spark, target_count: int) -> None:
    """Verify vector sums on a small input using the execution plan for twenty million entries."""
    weights = random_matrix(8, 30, 0.6, 19)
    matrix = random_matrix(30, 10, 0.6, 20)
    weights_df = make_entries_df(spark, weights).filter("v != 0")
    expected = weights @ matrix
    large_vectors = replace(
        vectors_of(spark, matrix), dimension=10_000, entry_count=20_000_000
    )
    sums = vector_sums.sum_vectors(weights_df, large_vectors, target_count)
    assert collect_sorted_rows(sums.entries()) == cells_of(expected, expected != 0)


def test_partial_sum_merge_handles_about_two_million_entries_per_task(
    spark, monkeypatch
):
    partition_counts = []
    original_sum_tiles = vector_sums._sum_tiles

    def sum_tiles_spy(*args):
        merged = original_sum_tiles(*args)
        partition_counts.append(merged.rdd.getNumPartitions())
        return merged

    monkeypatch.setattr(vector_sums, "_sum_tiles", sum_tiles_spy)
    check_sums_with_large_input_plan(spark, 2000)
    assert 2 * 2000 * 10_000 / partition_counts[0] < 2_100_000


def test_term_materialization_handles_about_one_million_entries_per_task(
    spark, monkeypatch
):
    partition_counts = []
    original_materialize = vector_sums.materialize

    def materialize_spy(terms):
        materialized = original_materialize(terms)
        partition_counts.append(materialized.rdd.getNumPartitions())
        return materialized

    monkeypatch.setattr(vector_sums, "materialize", materialize_spy)
    check_sums_with_large_input_plan(spark, 2000)
    assert 20_000_000 / partition_counts[0] < 1_050_000


def build_shuffle_runs(
    left: np.ndarray, right: np.ndarray, right_ids: np.ndarray
) -> pa.Table:
    """Build the shuffle payload for ranking the right rows, with all left rows in a single run."""

    def make_block(ids: np.ndarray, matrix: np.ndarray) -> pa.Table:
        indices = [np.arange(matrix.shape[1])] * len(ids)
        return pa.table({"id": ids, "indices": indices, "values": list(matrix)})

    sides = make_block(np.arange(len(left)), left), make_block(right_ids, right)
    run_chunks = tiles.dense_runs(
        tiles.Tile(*sides, None, tiles.TileRules()), len(left)
    )
    column_types = {
        "run": "int64",
        "left_ids": "binary",
        "right_ids": "binary",
        "dots": "binary",
    }
    return pa.Table.from_batches(
        tiles.to_result_batches(run_chunks, pa.schema(column_types))
    )


def assert_ranked_exactly(
    runs: pa.Table, dots: np.ndarray, right_ids: np.ndarray
) -> None:
    ranked = pa.Table.from_batches(
        tiles.make_run_ranker(-math.inf, 6)(iter(runs.to_batches()))
    )
    assert list(zip(*ranked.to_pydict().values())) == [
        (row, right_ids[column], dots[row, column], rank)
        for row, order in enumerate(np.argsort(-dots, axis=1, kind="stable"))
        for rank, column in enumerate(order, start=1)
    ]


@pytest.mark.parametrize("density", [0, 0.1])
def test_zero_dot_product_is_shuffled_as_one_bit(density):
    left = random_matrix(3, 10, 0.4, 21)
    right = random_matrix(1001, 10, density, 22)
    dots, ids = left @ right.T, np.arange(len(right))
    runs = build_shuffle_runs(left, right, ids)
    assert_ranked_exactly(runs, dots, ids)
    assert runs["dots"].nbytes < 8 * np.count_nonzero(dots) + dots.size / 8 + 16


def test_right_ids_repeated_per_run_compress_well_in_shuffle():
    sparse_ids = np.random.default_rng(23).integers(1, 600, 5000).cumsum()
    ids = np.concatenate([[-(2**63)], sparse_ids, 2**32 + sparse_ids, [2**63 - 1]])
    left = random_matrix(3, 4, 0.6, 24)
    right = random_matrix(len(ids), 4, 0.2, 25)
    runs = build_shuffle_runs(left, right, ids)
    assert_ranked_exactly(runs, left @ right.T, ids)
    compressed = [
        pa.compress(encoded_ids.as_buffer(), "lz4") for encoded_ids in runs["right_ids"]
    ]
    assert sum(map(len, compressed)) < 2 * len(ids)
