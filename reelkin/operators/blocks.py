"""Sparse matrix operations on the bounded-size blocks processed by a single task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate number of values processed per chunk, chosen to fit in the CPU cache.
STEP_VALUES = 1 << 18
# Maximum number of cells in a block stored as a dense array (256 MB).
DENSE_CELLS = 1 << 25
# Cost of a scattered multiply-add relative to a dense one.
SCATTER_COST = 10


class Block(NamedTuple):
    """A sparse matrix in COO format. ``rows`` and ``cols`` index into the sorted id arrays."""

    row_ids: np.ndarray
    col_ids: np.ndarray
    rows: np.ndarray
    cols: np.ndarray
    values: np.ndarray

    def transposed(self) -> "Block":
        return Block(self.col_ids, self.row_ids, self.cols, self.rows, self.values)

    def sorted_by_row(self) -> "Block":
        order = np.argsort(
            self.rows.astype(np.min_scalar_type(len(self.row_ids))), kind="stable"
        )
        return self.take(order)

    def take(self, indexer: np.ndarray | slice) -> "Block":
        return self._replace(
            rows=self.rows[indexer],
            cols=self.cols[indexer],
            values=self.values[indexer],
        )

    def row_starts(self) -> np.ndarray:
        """Return CSR row pointers: each row's offset when sorted by row, then the entry count."""
        return np.append(
            0, np.bincount(self.rows, minlength=len(self.row_ids)).cumsum()
        )


class DenseChunk(NamedTuple):
    """Consecutive rows of a dense result, starting at row offset ``first``."""

    first: int
    row_ids: np.ndarray
    col_ids: np.ndarray
    values: np.ndarray

    @property
    def span(self) -> slice:
        return slice(self.first, self.first + len(self.row_ids))


def build_block(
    row_ids: np.ndarray, indices: pa.ListArray, values: pa.ListArray
) -> Block:
    """Build a block with one row per sparse vector."""
    encoded = indices.flatten().dictionary_encode()
    col_ids, positions = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(row_ids)), indices.value_lengths().to_numpy())
    cols = positions[encoded.indices.to_numpy()]
    return Block(row_ids, col_ids, rows, cols, values.flatten().to_numpy())


def find_positions(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the position of each id in an ascending array, or -1 if it is missing."""
    if not len(sorted_ids):
        return np.full(len(ids), -1)
    positions = np.searchsorted(sorted_ids, ids).clip(max=len(sorted_ids) - 1)
    return np.where(sorted_ids[positions] == ids, positions, -1)


def steps(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` ranges that each cost about ``STEP_VALUES``."""
    chunk_ids = (costs.cumsum() - costs) // STEP_VALUES
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(costs)]
    )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges with the given starts and lengths into a flat array of positions."""
    positions = np.repeat(starts - (lengths.cumsum() - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches until they reach ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def with_memory_release(results: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's results, releasing unused memory to the OS before and after it runs.

    Workers are reused, and NumPy and Arrow retain freed memory in separate allocators, so a
    worker's footprint would otherwise grow to the sum of their peak usage.
    """
    release_memory()
    yield from results
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. The system pool wraps the C allocator, which NumPy uses."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def add_products(
    into: np.ndarray, left: Block, right: Block, offsets: np.ndarray
) -> None:
    """Add ``left @ right`` to a dense array. ``right`` must be row-sorted, with row ``offsets``."""
    lengths = offsets[left.cols + 1] - offsets[left.cols]
    right_positions = spans(offsets[left.cols], lengths)
    flat_indices = np.repeat(left.rows * into.shape[1], lengths)
    flat_indices += right.cols[right_positions]
    products = np.repeat(left.values, lengths)
    products *= right.values[right_positions]
    np.add.at(into.reshape(-1), flat_indices, products)


def multiply(left: Block, right: Block) -> Iterator[DenseChunk]:
    """Yield ``left @ right`` in chunks of rows. ``left`` must be sorted by row."""
    left = left._replace(
        col_ids=right.row_ids,
        cols=find_positions(right.row_ids, left.col_ids)[left.cols],
    )
    if not (matched := left.cols >= 0).all():
        left = left.take(matched)
    left_starts = left.row_starts()
    right_starts = right.row_starts()
    n_rows = len(left.row_ids)
    n_inner = len(right.row_ids)
    n_cols = len(right.col_ids)

    ops_per_row = np.bincount(
        left.rows, np.diff(right_starts)[left.cols], n_rows
    ).astype(np.int64)
    dense_is_faster = (
        ops_per_row.sum() * SCATTER_COST > (len(left.values) + n_inner) * n_cols
    )
    if dense_is_faster and n_inner * n_cols <= DENSE_CELLS:
        dense = np.zeros((n_inner, n_cols))
        dense[right.rows, right.cols] = right.values
        for first, end in steps(np.full(n_rows, n_cols)):
            values = np.empty((end - first, n_cols))
            for row, (start, stop) in enumerate(
                pairwise(left_starts[first : end + 1].tolist())
            ):
                left.values[start:stop].dot(
                    dense.take(left.cols[start:stop], 0), values[row]
                )
            yield DenseChunk(first, left.row_ids[first:end], right.col_ids, values)
    else:
        right = right.sorted_by_row()
        for first, end in steps(ops_per_row + n_cols):
            values = np.zeros((end - first, n_cols))
            chunk = left.take(slice(left_starts[first], left_starts[end]))
            add_products(
                values, chunk._replace(rows=chunk.rows - first), right, right_starts
            )
            yield DenseChunk(first, left.row_ids[first:end], right.col_ids, values)


def score_keys(values: np.ndarray, places: int) -> np.ndarray:
    """NumPy equivalent of :func:`reelkin.functions.ordering.score_key`."""
    return np.floor(values * 10.0**places + 0.5)


def top_k_positions(
    rows: np.ndarray, values: np.ndarray, k_per_row: np.ndarray, places: int
) -> np.ndarray:
    """Return the positions of each row's top ``k_per_row[row]`` values, earliest first on ties."""
    order = np.lexsort((-score_keys(values, places), rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k_per_row[rows]]


def nonzero_2d(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` for a 2D mask using the much faster ``np.flatnonzero``."""
    return np.divmod(np.flatnonzero(mask), max(1, mask.shape[1]))


def top_k_cells(
    values: np.ndarray, k_per_row: np.ndarray, above: float | np.ndarray, places: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(rows, cols)`` of each dense row's top ``k_per_row[row]`` values over ``above``."""
    eligible = values > np.reshape(above, (-1, 1))
    if np.count_nonzero(eligible) <= 4 * k_per_row.clip(0).sum():
        rows, cols = nonzero_2d(eligible)
    else:
        lower_bounds = np.maximum(_top_k_lower_bounds(values, k_per_row, places), above)
        rows, cols = nonzero_2d(values > lower_bounds[:, None])
    selected = top_k_positions(rows, values[rows, cols], k_per_row, places)
    return rows[selected], cols[selected]


def _top_k_lower_bounds(
    values: np.ndarray, k_per_row: np.ndarray, places: int
) -> np.ndarray:
    # A row's k-th largest segment maximum is a cheap lower bound on its k-th largest value.
    segment_size = max(1, values.shape[1] // (8 * max(1, int(k_per_row.max()))))
    maxima = np.maximum.reduceat(
        values, np.arange(0, values.shape[1], segment_size), axis=1
    )
    maxima = np.sort(np.pad(maxima, ((0, 0), (1, 0)), constant_values=-np.inf), axis=1)
    bounds = (
        maxima[np.arange(len(maxima)), -k_per_row.clip(1, maxima.shape[1])]
        - 2 * 10.0**-places
    )
    return np.nextafter(bounds, -np.inf)
