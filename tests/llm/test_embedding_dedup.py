import math
from itertools import compress

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelkin.llm import queries
from reelkin.llm.embedding_dedup import HyperplaneTables, find_embedding_components
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def collect_components(spark, rows, element_type="float", **kwargs):
    embeddings_df = spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )
    results = find_embedding_components(
        with_conflicting_columns(embeddings_df), **kwargs
    ).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)
    assert len({row.vec_id for row in results}) == len(results)
    return {row.vec_id: (row.n_links, row.component_id) for row in results}


def brute_force_components(ids, vectors):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    return find_connected_components(
        {
            vec_id: set(compress(ids, row)) - {vec_id}
            for vec_id, row in zip(ids, adjacency)
        }
    )


def test_clusters_duplicates_and_chains_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(3)
    tight_centroid, loose_centroid, duplicate = rng.normal(size=(3, 24))
    arc = np.zeros((12, 24))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(12) * 0.3), np.sin(np.arange(12) * 0.3)
    vectors = np.vstack(
        [
            tight_centroid + 0.05 * rng.normal(size=(60, 24)),
            loose_centroid + 0.3 * rng.normal(size=(60, 24)),
            np.tile([duplicate, duplicate, 3 * duplicate], (10, 1)),
            arc,
            rng.normal(size=(100, 24)),
        ]
    )
    ids = (rng.permutation(len(vectors)) * 2**33 - 5).tolist()
    actual = collect_components(spark, zip(ids, vectors.tolist()), miss_rate=1e-7)
    assert actual == brute_force_components(ids, vectors)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    base, orthogonal = np.random.default_rng(5).normal(size=(2, 2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (orthogonal * base).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.repeat([0.9001, 0.8999], 1000)[:, None]
    rotated = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    components = collect_components(
        spark, enumerate(np.vstack([base, rotated]).tolist())
    )
    assert np.mean([components[vec_id][0] == 1 for vec_id in range(1000)]) > 0.985
    assert not any(components[vec_id][0] for vec_id in range(1000, 2000))


@pytest.mark.parametrize("vectors", [0, 10**6, 10**10])
def test_index_meets_target_miss_rate_at_every_size(vectors):
    index = HyperplaneTables.sized_for(vectors, 0.9, 0.005, "float32", 0)
    assert (1 - (1 - math.acos(0.9) / math.pi) ** index.planes) ** index.tables <= 0.005
    assert vectors / 2**index.planes <= 256


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0], [-1.0, -1.0]]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (12, [1e300, 1e300]),
        (13, None),
        (None, [1.0, 1.0]),
    ]
    singletons = {vec_id: (0, vec_id) for vec_id in range(16)}
    assert collect_components(spark, rows, "double") == singletons | {
        12: (1, 12),
        13: (1, 12),
    }


def test_empty_input_returns_no_components(spark):
    assert collect_components(spark, []) == {}


def test_query_matches_brute_force(spark, data_dirs):
    table = pq.read_table(f"{data_dirs['sf0.01']}/embeddings.parquet").to_pydict()
    results = queries.near_duplicate_embeddings(spark, data_dirs["sf0.01"]).collect()
    expected = brute_force_components(table["vec_id"], table["embedding"])
    assert {row.vec_id: (row.n_links, row.component_id) for row in results} == expected
