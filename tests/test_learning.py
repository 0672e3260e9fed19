"""Test the learned models' saved artifacts, handling of degenerate input and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from reelkin.learning.directions import Directions
from reelkin.learning.embeddings import (
    EMBEDDING_METHOD,
    learn_embeddings,
    with_watch_next,
)
from reelkin.learning.segments import Segments
from reelkin.plans.inputs import CUTOFF, Inputs
from reelkin.recommender.model import Model
from reelkin.sources.scratch import materialize
from tests.brute_force import Dense, read_watches
from tests.helpers import collect_sorted_rows, make_watches_df


@pytest.fixture(scope="module")
def three_crowds(spark):
    """Return user vectors for clusters of 10, 6 and 4 users, with identical baskets in each."""
    baskets = [[1, 2, 3, 4]] * 10 + [[5, 6, 7, 8]] * 6 + [[9, 10, 11, 12]] * 4
    return Model.train(make_watches_df(spark, dict(enumerate(baskets)))).user_vectors


def test_component_count_is_capped_at_matrix_rank(three_crowds):
    summary_df = Directions.fit(three_crowds, 10).summary().drop("singular_value")
    assert collect_sorted_rows(summary_df) == [(1, 0.5), (2, 0.3), (3, 0.2)]


def test_finds_all_components_with_repeated_singular_values(spark):
    orthogonal_vectors = Model.train(
        make_watches_df(spark, {user: [user] for user in range(12)})
    ).user_vectors
    np.testing.assert_allclose(
        Directions.fit(orthogonal_vectors, 10).singular_values, np.ones(10)
    )


def test_saved_coordinates_equal_user_vectors_projected_onto_loadings(
    spark, data_dirs, tmp_path
):
    Directions.fit(Inputs(spark, data_dirs["awkward"]).user_vectors(), 3).save(
        str(tmp_path)
    )
    dense = Dense(read_watches(data_dirs["awkward"]))
    loadings = pd.read_parquet(tmp_path / "loadings").pivot(
        index="bucket", columns="component"
    )
    loadings = loadings.reindex(dense.buckets, fill_value=0).to_numpy()
    saved = pd.read_parquet(tmp_path / "coordinates")
    expected = dense.units[dense.user_rows(saved.user_id)] @ loadings
    np.testing.assert_allclose(np.stack(saved.coordinates), expected, atol=1e-12)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)


def test_identical_users_share_a_segment_and_match_its_centroid(three_crowds):
    segments = Segments.fit(three_crowds, 20)
    stats_df = (
        segments.members().groupBy("segment").agg(F.count("*"), F.max("distance"))
    )
    assert collect_sorted_rows(stats_df.drop("segment")) == [
        (4, 0.0),
        (6, 0.0),
        (10, 0.0),
    ]
    assert (
        collect_sorted_rows(segments.centre_entries().select("weight")) == [(0.5,)] * 12
    )


@pytest.fixture(scope="module")
def embedded_at_cutoff(spark, data_dirs):
    train_df = (
        Inputs(spark, data_dirs["sf0.1"])
        .table("watches")
        .where(F.col("watched_at") < CUTOFF)
    )
    embeddings_df = with_watch_next(
        materialize(learn_embeddings(train_df)), EMBEDDING_METHOD.rank, 5
    )
    return embeddings_df.toArrow().to_pandas().set_index("movie_id")


def test_watch_next_beats_popularity_baseline_on_holdout(embedded_at_cutoff, data_dirs):
    watches = read_watches(data_dirs["sf0.1"]).sort_values("watched_at")
    popular_ids = watches[watches.watched_at < CUTOFF].movie_id.value_counts().index[:5]
    holdout = watches[watches.watched_at >= CUTOFF]
    transitions = holdout.assign(
        next_id=holdout.groupby("user_id").movie_id.shift(-1)
    ).dropna()
    transitions = transitions[transitions.movie_id != transitions.next_id]
    watch_next = embedded_at_cutoff.watch_next.to_dict()
    hits = sum(
        next_id in watch_next.get(movie_id, [])
        for movie_id, next_id in zip(transitions.movie_id, transitions.next_id)
    )
    assert hits > 1.1 * transitions.next_id.isin(popular_ids).sum()


def test_consecutive_holdout_movies_embed_closer_than_random_pairs(
    embedded_at_cutoff, data_dirs
):
    embeddings = embedded_at_cutoff.embedding
    watches = read_watches(data_dirs["sf0.1"]).sort_values("watched_at")
    watches = watches.drop_duplicates(["user_id", "movie_id"])
    holdout = watches[
        (watches.watched_at >= CUTOFF) & watches.movie_id.isin(embeddings.index)
    ]
    transitions = holdout.assign(
        next_id=holdout.groupby("user_id").movie_id.shift(-1)
    ).dropna()
    current_vecs, next_vecs = (
        np.stack(embeddings[ids]) for ids in (transitions.movie_id, transitions.next_id)
    )
    shuffled_vecs = np.random.default_rng(0).permutation(next_vecs)
    assert (
        np.mean(
            (current_vecs * next_vecs).sum(axis=1)
            > (current_vecs * shuffled_vecs).sum(axis=1)
        )
        > 0.65
    )
