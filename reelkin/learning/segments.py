"""Audience segmentation using k-means on L2-normalized user vectors."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_uniform
from reelkin.operators.blocks import find_positions
from reelkin.operators.projection import Projector
from reelkin.operators.vectors import Vectors
from reelkin.sources.parquet import store_parquet

# Iterations that assign users by cosine similarity before switching to Euclidean distance.
_WARM_UP_PASSES = 3
# Squared distances within this tolerance are treated as ties, to absorb floating-point error.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Segments:
    """Assigns users to the nearest column of ``anchors``; ``centres`` holds the cluster means."""

    projector: Projector
    anchors: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls, users: Vectors, num_segments: int, tolerance: float = 0.01, seed: int = 42
    ) -> "Segments":
        """Fit up to ``num_segments`` clusters with k-means.

        Iteration stops once the fraction of users that would be reassigned is at most
        ``tolerance``.

        Sparse unit vectors are roughly equidistant, so plain k-means assigns almost all users to
        the centroid with the smallest norm. The warm-up passes therefore normalize the centroids.
        """
        projector = Projector(users)
        anchors = centroids = _sample_user_vectors(projector, num_segments, seed)
        if not centroids.size:
            return cls(projector, anchors, centroids)
        for _ in range(_WARM_UP_PASSES):
            anchors = centroids / np.linalg.norm(centroids, axis=0)
            centroids, _ = _update_centroids(projector, anchors, anchors)
            anchors, centroids = _drop_empty_clusters(anchors, centroids)
        while True:
            new_centroids, reassigned_fraction = _update_centroids(
                projector, anchors, centroids
            )
            if reassigned_fraction <= tolerance:
                return cls(projector, anchors, centroids)
            anchors, centroids = _drop_empty_clusters(centroids, new_centroids)

    def members(self) -> DataFrame:
        """Return ``(user_id, segment, distance)``, with the distance to the segment's centroid."""
        basis = np.hstack([self.anchors, self.centres])
        assignments_df = self.projector.project(
            basis, partial(_assign_segments, squares=(basis**2).sum(axis=0))
        )
        return assignments_df.select(
            F.col("id").alias("user_id"),
            F.col("coordinates")[0].cast("int").alias("segment"),
            F.col("coordinates")[1].alias("distance"),
        )

    def centre_entries(self) -> DataFrame:
        """Return the non-zero centroid entries as ``(segment, bucket, weight)``."""
        rows, segments = np.nonzero(self.centres)
        entries = {
            "segment": segments.astype(np.int32),
            "bucket": self.projector.indices[rows].astype(np.int32),
            "weight": self.centres[rows, segments],
        }
        return self.projector.rows.sparkSession.createDataFrame(pa.table(entries))

    def save(self, path: str) -> None:
        """Write the centroids to Parquet, overwriting any existing output."""
        store_parquet(self.centre_entries(), path)


def _sample_user_vectors(
    projector: Projector, num_samples: int, seed: int
) -> np.ndarray:
    """Sample distinct user vectors and return them as matrix columns.

    Sampling is weighted by the number of non-zeros, as denser vectors overlap with more users.
    """
    sample_key = -F.log(hash_uniform("indices", seed)) / F.size("indices")
    candidates_df = projector.rows.groupBy(sample_key.alias("lot")).agg(
        F.min("id").alias("id")
    )
    ids = [row.id for row in candidates_df.orderBy("lot").take(num_samples)]
    sampled_rows = sorted(projector.rows.filter(F.col("id").isin(ids)).collect())
    vectors = np.zeros((len(projector.indices), len(sampled_rows)))
    for column, row in enumerate(sampled_rows):
        vectors[find_positions(projector.indices, row["indices"]), column] = row[
            "values"
        ]
    return vectors


def _update_centroids(
    projector: Projector, anchors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one k-means step and return the new centroids and the fraction of users reassigned."""
    basis = np.hstack([anchors, centroids])
    sums, counts = projector.pull_back(
        basis, partial(_encode_assignments, squares=(basis**2).sum(axis=0))
    )
    cluster_sizes = counts[:-1]
    num_reassigned = counts[-1]
    return (
        sums[:, :-1] / np.maximum(cluster_sizes, 1),
        num_reassigned / cluster_sizes.sum(),
    )


def _drop_empty_clusters(
    anchors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_users = centroids.any(axis=0)
    return anchors[:, has_users], centroids[:, has_users]


def _compute_centroid_distances(
    dots: np.ndarray, squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each user's segment and squared distances to its centroid and to all centroids."""
    anchor_sq_dists, centroid_sq_dists = np.hsplit(1 - 2 * dots + squares, 2)
    segments = _nearest_centroid(anchor_sq_dists)
    return (
        segments,
        centroid_sq_dists[np.arange(len(dots)), segments],
        centroid_sq_dists,
    )


def _nearest_centroid(distances: np.ndarray) -> np.ndarray:
    return (distances <= distances.min(axis=1, keepdims=True) + _TIE_TOLERANCE).argmax(
        axis=1
    )


def _encode_assignments(dots: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """One-hot encode each user's nearest centroid and append a column that flags reassignment."""
    _, assigned_sq_dists, centroid_sq_dists = _compute_centroid_distances(dots, squares)
    is_reassigned = centroid_sq_dists.min(axis=1) < assigned_sq_dists - _TIE_TOLERANCE
    return np.column_stack(
        [
            np.eye(centroid_sq_dists.shape[1])[_nearest_centroid(centroid_sq_dists)],
            is_reassigned,
        ]
    )


def _assign_segments(dots: np.ndarray, squares: np.ndarray) -> np.ndarray:
    segments, sq_dists, _ = _compute_centroid_distances(dots, squares)
    return np.column_stack(
        [segments, np.sqrt(np.where(sq_dists > _TIE_TOLERANCE, sq_dists, 0))]
    )
