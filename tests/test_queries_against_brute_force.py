"""Test queries with no SQL equivalent against dense NumPy references or by held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from reelkin.plans.catalogue import get_query_sql
from tests.brute_force import (
    Dense,
    hash_to_buckets,
    count_popularity_hits,
    read_watches,
    split_watches,
)
from tests.datasets import CUTOFF
from tests.helpers import QUERIES, run_cases_concurrently, get_selected_cases

# A learned model needs roughly this many users before it can be expected to beat a baseline.
MIN_USERS = 2000
CHECKS = {}


def checks(test):
    CHECKS[test.__name__] = test
    return test


def assert_ranked(
    rows: pd.DataFrame, group_key: str = "user_id", by: str | None = None
) -> None:
    grouped = rows.sort_values([group_key, "rank"]).groupby(group_key)
    assert (grouped.cumcount() + 1).sort_index().tolist() == rows["rank"].tolist()
    assert by is None or not (grouped[by].diff() > 1e-6).any()


def top_k_sums(values: np.ndarray, k: int) -> np.ndarray:
    return np.sort(values, axis=1)[:, -k:].sum(axis=1)


def fraction_within_tolerance(estimates, exact_values) -> float:
    return np.mean(
        np.abs(estimates - exact_values) <= np.maximum(2, 0.05 * exact_values)
    )


@checks
def sample_users(rows, data_dir):
    user_ids = set(read_watches(data_dir).user_id)
    assert sorted(rows.draw) == list(range(1, 11))
    assert rows.user_id.is_unique and set(rows.user_id) <= user_ids


@checks
def train_and_recommend_random_user(rows, data_dir):
    lines = pd.read_parquet(f"{data_dir}/watch_lines.parquet").line
    tokens = lines.str.extract(r"(?a)\A\s*([+-]?\d+)\s+([+-]?\d+)\s*\Z").dropna()
    pairs = [[int(token) for token in pair] for pair in tokens.to_numpy()]
    pairs = [pair for pair in pairs if -(2**63) <= min(pair) and max(pair) < 2**63]
    dense = Dense(pd.DataFrame(pairs, columns=["user_id", "movie_id"]))
    (user_index,) = dense.user_rows(rows.user_id.unique())
    scores = dense.cosines[user_index] @ dense.watched
    top_indices = np.argsort(-scores.round(6), kind="stable")[:5]
    rows = rows.sort_values("rank")
    assert rows.movie_id.tolist() == dense.movies[top_indices].tolist()
    np.testing.assert_allclose(rows.score, scores[top_indices])


@checks
def approx_similar_user_pairs(rows, data_dir):
    dense = Dense(read_watches(data_dir))
    exact_cosines = dense.cosines[
        dense.user_rows(rows.user_a), dense.user_rows(rows.user_b)
    ]
    assert (rows.user_a < rows.user_b).all() and not rows.duplicated(
        ["user_a", "user_b"]
    ).any()
    assert rows.cosine.between(0.2, 1).all()
    np.testing.assert_allclose(rows.cosine, exact_cosines)
    assert (exact_cosines >= 0.3).sum() >= 0.95 * np.triu(dense.cosines >= 0.3).sum()


@checks
def approx_user_neighbours(rows, data_dir):
    dense = Dense(read_watches(data_dir))
    user_indices = dense.user_rows(rows.user_id)
    assert_ranked(rows, by="cosine")
    assert (
        rows["rank"].max() <= 10
        and not rows.duplicated(["user_id", "neighbour_id"]).any()
    )
    assert (rows.cosine > 0).all()
    exact_cosines = dense.cosines[user_indices, dense.user_rows(rows.neighbour_id)]
    np.testing.assert_allclose(rows.cosine, exact_cosines)
    actual_sums = np.bincount(user_indices, rows.cosine, len(dense.users))
    ideal_sums = top_k_sums(dense.cosines, 10)
    assert np.mean(actual_sums[ideal_sums > 0] / ideal_sums[ideal_sums > 0]) >= 0.95


@checks
def approx_recommend_all_users(rows, data_dir):
    dense = Dense(read_watches(data_dir))
    user_indices = dense.user_rows(rows.user_id)
    exact_scores = dense.scores[user_indices, dense.movie_columns(rows.movie_id)]
    assert_ranked(rows)
    assert (exact_scores > 0).all() and not rows.duplicated(
        ["user_id", "movie_id"]
    ).any()
    recs_per_user = np.bincount(user_indices, minlength=len(dense.users))
    assert (recs_per_user == np.minimum(5, (dense.scores > 0).sum(axis=1))).all()
    actual_sums = np.bincount(user_indices, exact_scores, len(dense.users))
    ideal_sums = top_k_sums(dense.scores, 5)
    assert np.mean(actual_sums[ideal_sums > 0] / ideal_sums[ideal_sums > 0]) >= 0.95


@checks
def approx_idf(rows, data_dir):
    watches = read_watches(data_dir)
    exact_doc_freqs = watches.groupby(
        hash_to_buckets(watches.movie_id)
    ).user_id.nunique()
    rows = rows.sort_values("bucket")
    assert rows.bucket.tolist() == exact_doc_freqs.index.tolist()
    assert fraction_within_tolerance(rows.user_count, watches.user_id.nunique()) == 1
    assert (
        fraction_within_tolerance(rows.doc_freq.to_numpy(), exact_doc_freqs.to_numpy())
        >= 0.99
    )
    assert rows.doc_freq.between(1, rows.user_count).all()
    np.testing.assert_allclose(
        rows.idf, np.log((rows.user_count + 1) / (rows.doc_freq + 1))
    )


@checks
def approx_movie_reach(rows, data_dir):
    watches = read_watches(data_dir).dropna(subset="watched_at")
    periods = [watches.watched_at.dt.strftime("%Y-%m"), "all"]
    watches_by_period = pd.concat([watches.assign(period=period) for period in periods])
    exact_counts = watches_by_period.groupby(["movie_id", "period"]).user_id.nunique()
    estimates = rows.set_index(["movie_id", "period"]).viewers.sort_index()
    assert estimates.index.tolist() == exact_counts.index.tolist()
    assert fraction_within_tolerance(estimates, exact_counts) >= 0.999


@checks
def approx_basket_size_quantiles(rows, data_dir):
    sizes = read_watches(data_dir).groupby("user_id").size().to_numpy()
    assert sorted(rows.percentile) == [10, 25, 50, 75, 90, 99, 100]
    assert rows.basket_size.max() == sizes.max()
    for percentile, size in zip(rows.percentile, rows.basket_size):
        assert size in sizes
        assert (
            100 * np.mean(sizes < size) - 0.1
            <= percentile
            <= 100 * np.mean(sizes <= size) + 0.1
        )


@checks
def approx_cosine_distribution(rows, data_dir):
    cosines = Dense(read_watches(data_dir)).cosines
    assert sorted(rows.level_percent) == [0, 1, 2, 5, 10, 20]
    for percent, share in zip(rows.level_percent, rows.pair_share):
        exact_share = (cosines > percent / 100).sum() / (cosines.size - len(cosines))
        assert share == pytest.approx(exact_share, rel=0.05, abs=0.001)


@checks
def dense_watch_core(rows, data_dir):
    k_core = read_watches(data_dir).groupby(["user_id", "movie_id"]).size()
    while True:
        degrees = [k_core.groupby(level=level).transform("size") for level in (0, 1)]
        if (meets_min_degree := np.minimum(*degrees) >= 3).all():
            break
        k_core = k_core[meets_min_degree]
    assert (
        rows.set_index(["user_id", "movie_id"]).watch_count.sort_index().equals(k_core)
    )


@checks
def movie_walk_centrality(rows, data_dir):
    dense = Dense(read_watches(data_dir))
    user_indices, movie_indices = np.nonzero(dense.watched)
    user_scores = np.full(len(dense.users), 1 / len(dense.users))
    for _ in range(200):
        movie_scores = 0.85 * np.bincount(
            movie_indices, (user_scores / np.bincount(user_indices))[user_indices]
        )
        user_scores = 0.85 * np.bincount(
            user_indices, (movie_scores / np.bincount(movie_indices))[movie_indices]
        )
        user_scores += 0.15 / len(user_scores)
    rows = rows.sort_values("movie_id")
    assert rows.movie_id.tolist() == dense.movies.tolist()
    np.testing.assert_allclose(rows.centrality, movie_scores, rtol=1e-8)


@checks
def latent_taste_directions(rows, data_dir):
    unit_vectors = Dense(read_watches(data_dir)).units
    eigenvalues = np.linalg.eigvalsh(unit_vectors @ unit_vectors.T)[::-1][:10]
    rows = rows.sort_values("component")
    assert rows.component.tolist() == list(range(1, 11))
    np.testing.assert_allclose(rows.singular_value, np.sqrt(eigenvalues), rtol=1e-8)
    np.testing.assert_allclose(
        rows.energy_share, eigenvalues / unit_vectors.any(axis=1).sum(), rtol=1e-8
    )


@checks
def taste_segments(rows, data_dir):
    dense = Dense(read_watches(data_dir))
    assert sorted(rows.user_id) == dense.users[dense.units.any(axis=1)].tolist()
    assert rows.segment.between(0, 19).all()
    unit_vectors = dense.units[dense.user_rows(rows.user_id)]

    def squared_distances(labels):
        cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
        centroids = np.stack(
            [
                unit_vectors[labels == cluster_id].mean(axis=0)
                for cluster_id in cluster_ids
            ]
        )
        sq_dists = 1 - 2 * unit_vectors @ centroids.T + (centroids**2).sum(axis=1)
        return sq_dists[np.arange(len(unit_vectors)), cluster_indices], sq_dists.min(
            axis=1
        )

    assigned_sq_dists, nearest_sq_dists = squared_distances(rows.segment.to_numpy())
    np.testing.assert_allclose(rows.distance**2, assigned_sq_dists, atol=1e-9)
    assert np.mean(assigned_sq_dists <= nearest_sq_dists + 1e-9) >= 0.95
    if len(unit_vectors) >= MIN_USERS:
        total_inertia = squared_distances(np.zeros(len(unit_vectors)))[0].sum()
        baseline_inertia = squared_distances(rows.user_id.to_numpy() % 20)[0].sum()
        assert total_inertia - assigned_sq_dists.sum() >= 2 * (
            total_inertia - baseline_inertia
        )


@checks
def learn_taste_factors(rows, data_dir):
    dense = Dense(read_watches(data_dir))
    users, movies = (
        rows[rows.side == side].sort_values("entity_id") for side in ("user", "movie")
    )
    assert users.entity_id.tolist() == dense.users.tolist()
    assert movies.entity_id.tolist() == dense.movies.tolist()
    assert np.stack(rows.factors).shape[1] == 16
    watched = dense.watched > 0
    confidence = 1 + 10 * dense.watched

    def loss(predictions):
        return (confidence * (watched - predictions) ** 2).sum()

    movie_baseline = (confidence * watched).sum(axis=0) / confidence.sum(axis=0)
    assert loss(np.stack(users.factors) @ np.stack(movies.factors).T) <= 0.8 * loss(
        movie_baseline
    )


@checks
def recommend_by_taste_factors(rows, data_dir):
    training, holdout_pairs = split_watches(data_dir, CUTOFF)
    user_indices = training.user_rows(rows.user_id)
    assert_ranked(rows, by="score")
    assert not training.watched[
        user_indices, training.movie_columns(rows.movie_id)
    ].any()
    recs_per_user = np.bincount(user_indices, minlength=len(training.users))
    assert (recs_per_user == np.minimum(5, (training.watched == 0).sum(axis=1))).all()
    if len(training.users) >= MIN_USERS:
        hits = len(holdout_pairs & set(zip(rows.user_id, rows.movie_id)))
        assert hits >= 1.2 * count_popularity_hits(training, holdout_pairs)


@checks
def learn_movie_embeddings(rows, data_dir):
    assert sorted(rows.movie_id) == sorted(
        set(read_watches(data_dir).dropna().movie_id)
    )
    vectors = np.stack(rows.embedding)
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1)
    known_ids = set(rows.movie_id)
    for movie_id, watch_next in zip(rows.movie_id, rows.watch_next):
        assert (
            len(watch_next) == len(known_ids.intersection(watch_next) - {movie_id}) <= 5
        )


@checks
def learn_recommendation_reranker(rows, data_dir):
    watches = read_watches(data_dir)
    recommended_pairs = set(zip(rows.user_id, rows.movie_id))
    assert_ranked(rows, by="score")
    assert rows.score.between(0, 1).all() and len(recommended_pairs) == len(rows)
    assert recommended_pairs.isdisjoint(zip(watches.user_id, watches.movie_id))


def test_every_query_without_reference_sql_has_a_check():
    assert set(CHECKS) == {
        name for name, query in QUERIES.items() if not get_query_sql(query)
    }


@pytest.fixture(scope="class")
def results(request, spark, data_dirs):
    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow().to_pandas()

    return run_cases_concurrently(
        run_query, get_selected_cases(request, "name", "data")
    )


@pytest.mark.parametrize("name", CHECKS)
class TestQueries:
    @pytest.mark.parametrize("data", ["awkward", "odd", "sf0.001", "sf0.1"])
    def test_result_passes_check(self, results, data_dirs, name, data):
        CHECKS[name](results[name, data].result(), data_dirs[data])

    @pytest.mark.parametrize("data", ["empty"])
    def test_empty_input_returns_no_rows(self, results, name, data):
        assert results[name, data].result().empty
