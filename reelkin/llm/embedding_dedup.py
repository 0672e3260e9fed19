"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets vectors by the signs of their projections onto a few random hyperplane
normals. Candidate pairs that share a bucket are verified with exact cosine similarity, and the
matches are grouped into connected components.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from reelkin.llm.linking import (
    Pairs,
    collapse_exact_duplicates,
    link_within_groups,
    assign_clusters,
)
from reelkin.llm.words import (
    to_binary_column,
    from_binary_column,
    split_batches,
    sizes_to_offsets,
)
from reelkin.sources.scratch import materialize_to_parquet

# Target bucket size, which determines the number of hyperplanes per table.
VECTORS_PER_BUCKET = 256
MIN_HYPERPLANES = 8
# Bytes of vector data to project per chunk.
HASHING_CHUNK_BYTES = 250_000


@dataclass(frozen=True)
class HyperplaneTables:
    """Executor-side LSH operations. The ``data`` column holds vectors as raw ``dtype`` bytes."""

    threshold: float
    planes: int
    tables: int
    dtype: str
    seed: int
    _normals: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float, dtype: str, seed: int
    ) -> "HyperplaneTables":
        """Choose enough hyperplanes for the target bucket size and tables for ``miss_rate``."""
        num_planes = max(
            MIN_HYPERPLANES,
            math.ceil(math.log2(max(num_vectors, 1) / VECTORS_PER_BUCKET)),
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
        num_tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        return cls(threshold, num_planes, num_tables, dtype, seed)

    def codes(self, unit_vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return each vector's hash code in each of the first ``num_tables`` tables."""
        dim = unit_vectors.shape[1]
        if dim not in self._normals:
            rng = np.random.default_rng([self.seed, dim])
            self._normals[dim] = rng.standard_normal((self.tables * self.planes, dim))
        sign_bits = unit_vectors @ self._normals[dim][: num_tables * self.planes].T > 0
        return sign_bits.reshape(len(unit_vectors), num_tables, self.planes) @ (
            1 << np.arange(self.planes)
        )

    def buckets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, HASHING_CHUNK_BYTES, "data"):
            sizes = pc.binary_length(chunk["data"]).to_numpy()
            for size in np.unique(sizes):
                size_group = chunk.filter(sizes == size)
                yield pa.record_batch(
                    {
                        "id": np.repeat(size_group["id"].to_numpy(), self.tables),
                        "size": np.full(len(size_group) * self.tables, size, np.int32),
                        "table": np.tile(
                            np.arange(self.tables, dtype=np.int32), len(size_group)
                        ),
                        "code": self.codes(
                            self._units(size_group["data"]), self.tables
                        ).ravel(),
                    }
                )

    def verified(self, tile: pa.RecordBatch, pairs: Pairs) -> Pairs:
        """Return pairs that meet the similarity threshold and collide in no earlier table."""
        unit_vectors = self._units(tile["data"])
        is_match = (unit_vectors @ unit_vectors.T)[pairs] >= self.threshold
        left_idx = pairs[0][is_match]
        right_idx = pairs[1][is_match]
        if len(left_idx):
            for table_codes in self.codes(unit_vectors, tile["table"][0].as_py()).T:
                no_collision = table_codes[left_idx] != table_codes[right_idx]
                left_idx = left_idx[no_collision]
                right_idx = right_idx[no_collision]
        return left_idx, right_idx

    def within_half(self, data: bytes, pivot: bytes) -> bool:
        """Return whether the angle to ``pivot`` is less than half the threshold angle.

        Angular distance is a metric, so any two such vectors match by the triangle inequality.
        """
        vector, pivot_vector = _normalize_rows(
            np.frombuffer(data + pivot, self.dtype).reshape(2, -1)
        )
        return vector @ pivot_vector >= math.cos(math.acos(self.threshold) / 2) + 1e-9

    def _units(self, data: pa.Array) -> np.ndarray:
        return _normalize_rows(
            from_binary_column(data, self.dtype)[0].reshape(len(data), -1)
        )


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Returns one ``(vec_id, n_links, component_id, kept)`` row per id. Two vectors are linked if
    their cosine similarity, computed in double precision, is at least ``threshold``. ``n_links``
    counts a vector's direct neighbors, ``component_id`` is the lowest id in its component, and
    ``kept`` is true for that id. There are no false positives. Regardless of input size, a pair
    exactly at the threshold is missed with probability at most ``miss_rate``, and more similar
    pairs are missed far less often.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are invalid
    and never linked. Vectors of different dimensions are never linked to each other. Rows with a
    null id are dropped. Rows that share an id are deduplicated by keeping the valid vector with the
    lowest SHA-256 digest. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    is_float32 = (
        embeddings.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    )
    serialized_df = vectors_df.mapInArrow(
        _serialize_with_digests, "id bigint, digest binary, data binary"
    )
    members_df, representatives_df = collapse_exact_duplicates(
        materialize_to_parquet(serialized_df, "vectors")
    )
    distinct_df = materialize_to_parquet(
        representatives_df.drop("digest"), "distinct-vectors"
    )

    dtype = "float32" if is_float32 else "float64"
    index = HyperplaneTables.sized_for(
        distinct_df.count(), threshold, miss_rate, dtype, seed
    )
    buckets_df = distinct_df.mapInArrow(
        index.buckets, "id bigint, size int, table int, code bigint"
    )
    buckets_df = materialize_to_parquet(buckets_df, "buckets")
    bucket_cols = ["code", "table", "size"]
    links = link_within_groups(
        buckets_df, bucket_cols, distinct_df, index.verified, index.within_half
    )
    return assign_clusters(members_df, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _serialize_with_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each vector to raw bytes with a SHA-256 digest, or a null digest if invalid."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().fill_null(0).to_numpy()
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        row_idx = np.repeat(np.arange(len(batch)), lengths)
        valid_mask = np.zeros(len(batch), bool)
        valid_mask[row_idx[values != 0]] = True
        valid_mask[row_idx[~np.isfinite(values)]] = False
        data = to_binary_column(values, sizes_to_offsets(lengths))
        digests = [
            hashlib.sha256(vector_bytes).digest() if is_valid else None
            for vector_bytes, is_valid in zip(data.to_pylist(), valid_mask)
        ]
        digests = pa.array(digests, pa.binary())
        yield pa.record_batch({"id": batch["id"], "digest": digests, "data": data})


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
