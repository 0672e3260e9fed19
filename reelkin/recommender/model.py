"""The trained recommender model."""

import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.operators.vector_sums import sum_vectors
from reelkin.operators.vectors import Vectors
from reelkin.recommender.features import Idf, fit_features, term_frequencies
from reelkin.recommender.matrix import (
    WatchedMatrix,
    explode_baskets,
    build_matrix_cells,
)
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize


@dataclass(frozen=True)
class Model:
    """The watch matrix, the fitted IDF and the ``(user_id, bucket, tf, weight)`` features.

    ``version`` identifies the content, and ``batches`` lists the updates merged since training.
    ``changes`` tracks the change feed position per user. ``prepared`` holds precomputed user
    vectors and movie profiles, if they were saved with the model.
    """

    matrix: WatchedMatrix
    idf: Idf
    features: DataFrame
    version: str = field(default_factory=lambda: uuid.uuid4().hex)
    batches: tuple[str, ...] = ()
    changes: DataFrame | None = None
    prepared: dict[str, Vectors] = field(default_factory=dict)

    @classmethod
    def train(
        cls, watches: DataFrame, feature_count: int = DEFAULT_FEATURE_COUNT
    ) -> "Model":
        """Train on all rows with a non-null ``user_id`` and ``movie_id``, counting repeat watches."""
        cells = materialize(build_matrix_cells(watches))
        return cls.from_counts(
            cells, term_frequencies(cells, feature_count), feature_count
        )

    @classmethod
    def from_counts(
        cls, cells: DataFrame, tf: DataFrame, feature_count: int
    ) -> "Model":
        """Build a model from materialized matrix cells and their term frequencies."""
        matrix, idf_and_features = run_concurrently(
            cells.sparkSession,
            lambda: WatchedMatrix.over(cells),
            lambda: fit_features(tf, feature_count),
        )
        return cls(matrix, *idf_and_features)

    @classmethod
    def from_matrix(
        cls, matrix: WatchedMatrix, feature_count: int = DEFAULT_FEATURE_COUNT
    ) -> "Model":
        tf = term_frequencies(matrix.cells, feature_count)
        return cls(matrix, *fit_features(tf, feature_count))

    @property
    def spark(self) -> SparkSession:
        return self.features.sparkSession

    @property
    def feature_count(self) -> int:
        return self.idf.feature_count

    @cached_property
    def user_vectors(self) -> Vectors:
        """Each user's L2-normalized TF-IDF vector, so dot products are cosine similarities."""
        return self.prepared.get("user_vectors") or self.idf.unit_vectors(self.features)

    @cached_property
    def movie_profiles(self) -> Vectors:
        """For each movie, the sum of its viewers' unit vectors, weighted by watch count.

        A movie's score is the weighted sum of a user's cosine similarities to its viewers, which
        equals one dot product with its profile. Scoring therefore avoids pairwise user comparisons,
        and its cost per user is independent of the number of users.
        """
        return self.prepared.get("movie_profiles") or self.profiles_from(
            self.matrix.cells
        )

    def profiles_from(self, cells: DataFrame, path: str | None = None) -> Vectors:
        """Compute profiles for only the movies in ``cells``."""
        weights = cells.select("movie_id", "user_id", "weight")
        return sum_vectors(
            weights, self.user_vectors, self.matrix.movie_count, path=path
        )

    def vectors_of(self, users: DataFrame | None) -> Vectors:
        """Return the unit vectors whose ``user_id`` is in ``users``, or all if it is ``None``."""
        if users is None:
            return self.user_vectors
        return self.user_vectors.pick(
            users.select(F.col("user_id").alias("id")).distinct()
        )

    def encode(self, baskets: DataFrame) -> DataFrame:
        """Encode new baskets as ``(basket_id, bucket, tf, weight)`` without refitting the IDF."""
        tf = term_frequencies(explode_baskets(baskets), self.feature_count, "basket_id")
        return self.idf.weigh(tf)

    def basket_vectors(self, baskets: DataFrame) -> Vectors:
        """Encode ``(basket_id, movie_ids)`` as unit vectors. Empty baskets get empty vectors."""
        zero_entries = baskets.select("basket_id", F.lit(0), F.lit(0), F.lit(0.0))
        return self.idf.unit_vectors(
            self.encode(baskets).union(zero_entries), "basket_id"
        )
