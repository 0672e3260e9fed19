"""Dense-matrix reference implementation of the recommender, for comparison on small data."""

from datetime import datetime
from functools import cached_property

import numpy as np
import pandas as pd


def hash_to_buckets(movie_ids, feature_count: int = 10_000) -> np.ndarray:
    """MurmurHash3 x86_32 with seed 42 of each id's eight bytes, modulo the feature count."""

    def rotate_left(value, bits):
        return (value << bits) | (value >> (32 - bits))

    words = np.array(movie_ids, "<i8").view("<u4").reshape(-1, 2)
    state = np.full(len(words), 42, np.uint32)
    for word in words.T:
        state = (
            rotate_left(state ^ (rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593), 13)
            * 5
            + 0xE6546B64
        )
    state ^= 8
    state = (state ^ (state >> 16)) * 0x85EBCA6B
    state = (state ^ (state >> 13)) * 0xC2B2AE35
    return (state ^ (state >> 16)).view(np.int32) % feature_count


def read_watches(data_dir: str) -> pd.DataFrame:
    watches = pd.read_parquet(
        f"{data_dir}/watches.parquet", dtype_backend="numpy_nullable"
    )
    id_columns = ["user_id", "movie_id"]
    return watches.dropna(subset=id_columns).astype(dict.fromkeys(id_columns, "int64"))


def split_watches(
    data_dir: str, cutoff: datetime
) -> tuple["Dense", set[tuple[int, int]]]:
    """Return a model of the watches before the cutoff and the holdout pairs at or after it."""
    watches = read_watches(data_dir)
    holdout = watches[watches.watched_at >= cutoff]
    return Dense(watches[watches.watched_at < cutoff]), set(
        zip(holdout.user_id, holdout.movie_id)
    )


class Dense:
    def __init__(self, watches: pd.DataFrame):
        self.users, self._rows = np.unique(watches.user_id, return_inverse=True)
        self.movies, self._columns = np.unique(watches.movie_id, return_inverse=True)

    def user_rows(self, user_ids) -> np.ndarray:
        assert np.isin(user_ids, self.users).all()
        return np.searchsorted(self.users, user_ids)

    def movie_columns(self, movie_ids) -> np.ndarray:
        assert np.isin(movie_ids, self.movies).all()
        return np.searchsorted(self.movies, movie_ids)

    @cached_property
    def watched(self) -> np.ndarray:
        return self._counts(self._columns)

    @cached_property
    def buckets(self) -> np.ndarray:
        return np.unique(hash_to_buckets(self.movies))

    @cached_property
    def units(self) -> np.ndarray:
        tf = self._counts(
            np.searchsorted(self.buckets, hash_to_buckets(self.movies))[self._columns]
        )
        weights = tf * np.log((len(tf) + 1) / ((tf > 0).sum(axis=0) + 1))
        norms = np.linalg.norm(weights, axis=1, keepdims=True)
        return weights / np.where(norms > 0, norms, 1)

    @cached_property
    def cosines(self) -> np.ndarray:
        """User-user cosine similarities, with the diagonal zeroed to exclude self-matches."""
        cosines = self.units @ self.units.T
        np.fill_diagonal(cosines, 0)
        return cosines

    @cached_property
    def scores(self) -> np.ndarray:
        return self.cosines @ self.watched

    def _counts(self, column_indices: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(self.users), column_indices.max(initial=-1) + 1))
        np.add.at(counts, (self._rows, column_indices), 1)
        return counts


def count_popularity_hits(model: Dense, holdout_pairs: set) -> int:
    viewer_counts = np.where(model.watched > 0, -1, (model.watched > 0).sum(axis=0))
    recommendations = model.movies[
        np.argsort(-viewer_counts.astype(np.int16), axis=1, kind="stable")[:, :5]
    ]
    return len(
        holdout_pairs & set(zip(np.repeat(model.users, 5), recommendations.ravel()))
    )
