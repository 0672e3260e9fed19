"""Distributed multiplication of a table of sparse vectors by a small dense matrix."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.blocks import Block, build_block, find_positions
from reelkin.operators.vectors import Vectors

ProjectionTransform = Callable[[np.ndarray], np.ndarray]


class Projector:
    """Projects a matrix ``X``, whose rows are a table's non-zero vectors, onto a dense basis.

    A basis has one row per feature index in use (``indices``). It is broadcast, and results of the
    same shape are collected, so both are bounded by the feature count, not the number of vectors.
    """

    def __init__(self, vectors: Vectors):
        self.rows = vectors.whole_rows().filter(F.size("indices") > 0)
        distinct_indices = vectors.entries().select("index").distinct().toArrow()
        self.indices = np.sort(distinct_indices["index"].to_numpy())

    def project(
        self, basis: np.ndarray, transform: ProjectionTransform = np.asarray
    ) -> DataFrame:
        """Return the rows of ``transform(X @ basis)`` as ``(id, coordinates)``."""
        broadcast_basis = self._share(basis)

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, coordinates in _project_batches(batches, broadcast_basis):
                transformed = _to_list_array(transform(coordinates))
                yield pa.record_batch({"id": block.row_ids, "coordinates": transformed})

        return self.rows.mapInArrow(
            project_batches, "id bigint, coordinates array<double>"
        )

    def pull_back(
        self, basis: np.ndarray, transform: ProjectionTransform = np.asarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``X.T @ R`` and the column sums of ``R``, where ``R = transform(X @ basis)``."""
        broadcast_basis = self._share(basis)
        shape = len(self.indices) + 1, transform(np.zeros((1, basis.shape[1]))).shape[1]

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for block, coordinates in _project_batches(batches, broadcast_basis):
                transformed = transform(coordinates)
                sums += np.vstack(
                    [
                        _multiply_dense(block.transposed(), transformed),
                        transformed.sum(axis=0),
                    ]
                )
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                {"row": nonzero_rows, "sums": _to_list_array(sums[nonzero_rows])}
            )

        sum_exprs = ", ".join(f"sum(sums[{column}])" for column in range(shape[1]))
        table = (
            self.rows.mapInArrow(sum_batches, "row bigint, sums array<double>")
            .groupBy("row")
            .agg(F.expr(f"array({sum_exprs})").alias("sums"))
            .toArrow()
        )
        broadcast_basis.destroy()
        sums = np.zeros(shape)
        values = table["sums"].combine_chunks().flatten().to_numpy()
        sums[table["row"].to_numpy()] = values.reshape(-1, shape[1])
        return sums[:-1], sums[-1]

    def _share(self, basis: np.ndarray) -> Broadcast:
        return self.rows.sparkSession.sparkContext.broadcast((self.indices, basis))


def _project_batches(
    batches: Iterator[pa.RecordBatch], broadcast_basis: Broadcast
) -> Iterator[tuple[Block, np.ndarray]]:
    indices, basis = broadcast_basis.value
    for batch in batches:
        block = build_block(batch["id"].to_numpy(), batch["indices"], batch["values"])
        block = block._replace(
            col_ids=indices, cols=find_positions(indices, block.col_ids)[block.cols]
        )
        yield block, _multiply_dense(block, basis)


def _multiply_dense(block: Block, dense: np.ndarray) -> np.ndarray:
    n_rows = len(block.row_ids)
    product = np.empty((n_rows, dense.shape[1]))
    for col_index, column in enumerate(np.ascontiguousarray(dense.T)):
        product[:, col_index] = np.bincount(
            block.rows, block.values * column[block.cols], n_rows
        )
    return product


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
