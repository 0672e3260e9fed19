"""Per-task tile processing: compute dot products in slabs (row chunks) and reduce them."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.operators.blocks import (
    Block,
    DenseChunk,
    top_k_cells,
    build_block,
    nonzero_2d,
    coalesce_batches,
    top_k_positions,
    find_positions,
    multiply,
    score_keys,
    spans,
    steps,
)
from reelkin.operators.components import union_components

PairRule = Literal["skip", "only", "discount"]
ColumnBatches = Iterator[tuple[np.ndarray, ...]]
Reducer = Callable[["Tile"], ColumnBatches]
# Merges the results of several tiles, given their shared left vectors and score lower bounds.
Merger = Callable[[ColumnBatches, pa.Table, np.ndarray], ColumnBatches]

# Sentinel for an excluded pair. It fails every "greater than" comparison.
LEFT_OUT = -np.inf
# Approximate size of the result batches returned to Spark.
RESULT_BYTES = 1 << 21
# A difference this small, relative to the value subtracted, may be only floating-point error.
_CANCELLATION = 1e-9
# Rounding error of a dot product, relative to the sum of its absolute products.
_ROUNDING = 1e-14
# Maximum number of top-k pairs a task buffers across tiles. Any more are flushed for Spark to merge.
_HELD_PAIRS = 1 << 19


class TileRules(NamedTuple):
    """Options that control which pairs a tile includes and how listed pairs are handled."""

    listed: PairRule | None = None
    skip_self: bool = False
    penalize_met: bool = False
    exact_zeros: bool = False


@dataclass
class Tile:
    """A left and a right block of vectors, both sorted by id, and the listed pairs between them.

    ``floors`` holds a lower bound for each left vector: the score a pair must exceed to enter
    that vector's top k, based on the tiles processed so far.
    """

    left: pa.Table
    right: pa.Table
    pairs: pa.Table | None
    rules: TileRules
    floors: np.ndarray | None = None

    def bounds(self, slab: DenseChunk, bound: float) -> float | np.ndarray:
        """Return each slab row's threshold: the greater of ``bound`` and its ``floors`` value."""
        return (
            bound if self.floors is None else np.maximum(self.floors[slab.span], bound)
        )

    @property
    def mirrored(self) -> bool:
        """Whether a block is compared with itself, so that every pair appears twice."""
        return self.right is self.left

    def slabs(self, both_orders: bool = False) -> Iterator[DenseChunk]:
        """Yield the tile's dot products in slabs, with excluded pairs set to ``LEFT_OUT``."""
        left, right = self._left_block, self._right_block
        if self.rules.penalize_met:
            left, right = _with_markers(left, self.left, 1), _with_markers(
                right, self.right, -1
            )
        slabs = multiply(left, right.transposed())
        if self.rules.exact_zeros and any(
            (side.values < 0).any() for side in (left, right)
        ):
            left, right = (
                side._replace(values=np.abs(side.values)) for side in (left, right)
            )
            slabs = map(_zero_rounding_noise, slabs, multiply(left, right.transposed()))
        for slab in slabs:
            if self.rules.listed:
                self._apply_listed(slab)
            if self.mirrored and not both_orders:
                slab.values[slab.row_ids[:, None] >= slab.col_ids] = LEFT_OUT
            elif self.mirrored or self.rules.skip_self:
                self_cols = find_positions(slab.col_ids, slab.row_ids)
                slab.values[
                    np.flatnonzero(self_cols >= 0), self_cols[self_cols >= 0]
                ] = LEFT_OUT
            yield slab

    def _apply_listed(self, slab: DenseChunk) -> None:
        bounds = np.searchsorted(self._listed.rows, [slab.span.start, slab.span.stop])
        slab_pairs = self._listed.take(slice(*bounds))
        cells = slab_pairs.rows - slab.first, slab_pairs.cols
        dots = slab.values[cells]
        if self.rules.listed == "skip":
            dots = LEFT_OUT
        elif self.rules.listed == "discount":
            dots = self._discounted(dots, slab_pairs)
        else:
            slab.values.fill(LEFT_OUT)
        slab.values[cells] = dots

    @cached_property
    def _left_block(self) -> Block:
        return _block(self.left)

    @cached_property
    def _right_block(self) -> Block:
        return self._left_block if self.mirrored else _block(self.right)

    @cached_property
    def _left_squares(self) -> np.ndarray:
        left = self._left_block
        return np.bincount(left.rows, left.values**2, len(left.row_ids))

    @cached_property
    def _listed(self) -> Block:
        left_ids = self._left_block.row_ids
        right_ids = self._right_block.row_ids
        rows = find_positions(left_ids, self.pairs["id"].to_numpy())
        cols = find_positions(right_ids, self.pairs["partner"].to_numpy())
        pair_weights = Block(
            left_ids, right_ids, rows, cols, self.pairs["weight"].to_numpy()
        )
        return pair_weights.take((rows >= 0) & (cols >= 0)).sorted_by_row()

    def _discounted(self, dots: np.ndarray, listed: Block) -> np.ndarray:
        """Compute ``left . (right - weight * left)`` for the listed pairs from ``left . right``.

        Near-zero results are recomputed element-wise to avoid catastrophic cancellation. This gives
        exactly 0 if the left vector was the only contribution, and preserves any true residual.
        """
        discounts = listed.values * self._left_squares[listed.rows]
        residuals = dots - discounts
        for pair_idx in np.flatnonzero(np.abs(residuals) < _CANCELLATION * discounts):
            left_indices, left_values = _get_vector(self.left, listed.rows[pair_idx])
            right_indices, right_values = _get_vector(self.right, listed.cols[pair_idx])
            difference = -listed.values[pair_idx] * left_values
            _, left_pos, right_pos = np.intersect1d(
                left_indices, right_indices, return_indices=True
            )
            difference[left_pos] += right_values[right_pos]
            residuals[pair_idx] = left_values @ difference
        return residuals


def make_tile_function(
    reducer: Reducer, rules: TileRules, is_self_join: bool, schema: pa.Schema
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Build the function that Spark applies to the cogrouped rows of each tile."""

    def reduce_tile(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        _, group, left_block, right_block = (value.as_py() for value in key)
        pairs = None
        if rules.listed:
            is_pair = left["partner"].is_valid()
            pairs = left.select(["id", "partner", "weight"]).filter(is_pair)
            left = left.filter(pc.invert(is_pair))
        if rules.listed == "only":
            left = left.filter(pc.is_in(left["id"], pairs["id"]))
        left = merge_vector_parts(left)
        right = (
            left
            if is_self_join and left_block == right_block
            else merge_vector_parts(right)
        )
        if not len(left) or not len(right):
            return schema.empty_table()
        results = reducer(Tile(left, right, pairs, rules))
        keyed_results = (
            (np.full(len(columns[0]), group), *columns) for columns in results
        )
        return pa.Table.from_batches(to_result_batches(keyed_results, schema), schema)

    return reduce_tile


def to_result_batches(
    kept: ColumnBatches, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert reducer output to record batches that are small enough to copy cheaply."""
    batches = (pa.record_batch(list(columns), schema=schema) for columns in kept)
    return coalesce_batches(batches, RESULT_BYTES)


def merge_vector_parts(parts: pa.Table) -> pa.Table:
    """Concatenate the parts of each vector into one row per id, sorted by id."""
    parts = parts.sort_by("id")
    _, first_rows = np.unique(parts["id"].to_numpy(), return_index=True)
    if len(first_rows) == len(parts):
        return parts
    vectors = parts.drop(["indices", "values"]).take(first_rows)
    for name in ("indices", "values"):
        list_array = parts[name].combine_chunks()
        offsets = list_array.offsets.take(np.append(first_rows, len(parts)))
        vectors = vectors.append_column(
            name, pa.ListArray.from_arrays(offsets, list_array.values)
        )
    return vectors


def get_score_lower_bounds(vectors: pa.Table) -> np.ndarray:
    """Return each vector's top-k score threshold: the ``floor`` column, or -inf if it is absent."""
    if "floor" in vectors.column_names:
        return vectors["floor"].to_numpy().copy()
    return np.full(len(vectors), -np.inf)


def _zero_rounding_noise(slab: DenseChunk, magnitudes: DenseChunk) -> DenseChunk:
    slab.values[np.abs(slab.values) <= _ROUNDING * magnitudes.values] = 0
    return slab


def _block(vectors: pa.Table) -> Block:
    list_arrays = (vectors[name].combine_chunks() for name in ("indices", "values"))
    return build_block(vectors["id"].to_numpy(), *list_arrays)


def _with_markers(block: Block, vectors: pa.Table, sign: int) -> Block:
    """Return the block with ``sign`` added at a negative index for each ``met`` column value."""
    met = vectors["met"].combine_chunks()
    markers = build_block(block.row_ids, met, met)
    num_marker_cols = len(markers.col_ids)
    return Block(
        block.row_ids,
        np.append(-1 - markers.col_ids[::-1], block.col_ids),
        np.append(markers.rows, block.rows),
        np.append(num_marker_cols - 1 - markers.cols, num_marker_cols + block.cols),
        np.append(np.full(len(markers.rows), sign), block.values),
    ).sorted_by_row()


def _get_vector(vectors: pa.Table, row: int) -> list[np.ndarray]:
    arrays = (vectors[name][row].values for name in ("indices", "values"))
    return [array.to_numpy(zero_copy_only=False) for array in arrays]


def _gather_cells(
    slab: DenseChunk, rows: np.ndarray, cols: np.ndarray
) -> tuple[np.ndarray, ...]:
    return slab.row_ids[rows], slab.col_ids[cols], slab.values[rows, cols]


def pairs_above(tile: Tile, bound: float) -> ColumnBatches:
    """Yield (left id, right id, dot product) for the pairs that score above ``bound``."""
    for slab in tile.slabs():
        yield _gather_cells(slab, *nonzero_2d(slab.values > bound))


def tagged_pairs(tile: Tile, bound: float) -> ColumnBatches:
    """Like :func:`pairs_above`, but only for pairs that share at least one value in ``tags``."""
    left = _build_tag_block(tile.left)
    right = _build_tag_block(tile.right)
    row_starts = left.row_starts()
    width = len(right.row_ids)
    key_offsets = find_positions(right.col_ids, left.col_ids)[left.cols] * width
    right_keys = np.sort(right.cols * width + right.rows)
    for slab in tile.slabs():
        rows, cols = nonzero_2d(slab.values > bound)
        tag_starts = row_starts[slab.first + rows]
        tag_counts = row_starts[slab.first + rows + 1] - tag_starts
        has_shared_tag = np.zeros(len(rows), bool)
        for start, end in steps(tag_counts):
            pair_indices = np.repeat(np.arange(start, end), tag_counts[start:end])
            probe_keys = (
                key_offsets[spans(tag_starts[start:end], tag_counts[start:end])]
                + cols[pair_indices]
            )
            has_shared_tag[
                pair_indices[find_positions(right_keys, probe_keys) >= 0]
            ] = True
        yield _gather_cells(slab, rows[has_shared_tag], cols[has_shared_tag])


def _build_tag_block(vectors: pa.Table, value_col: str = "tags") -> Block:
    list_arrays = (vectors[name].combine_chunks() for name in ("tags", value_col))
    return build_block(vectors["id"].to_numpy(), *list_arrays)


def dense_runs(tile: Tile, length: int) -> ColumnBatches:
    """Yield all dot products as encoded chunks, grouped into runs of ``length`` left vectors.

    Each chunk is keyed by the first left id of its run.
    """
    ids = tile.left["id"].to_numpy()
    right_ids = _encode_ids(tile.right["id"].to_numpy())
    for slab in tile.slabs():
        runs = np.arange(slab.span.start, slab.span.stop) // length
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(runs, prepend=-1)), len(runs)]
        ):
            left_ids = _encode_ids(slab.row_ids[start:end])
            chunk = left_ids, right_ids, _encode_dots(slab.values[start:end])
            yield ids[[runs[start] * length]], *[
                np.array([encoded], object) for encoded in chunk
            ]


def _encode_ids(ids: np.ndarray) -> bytes:
    """Delta-encode ascending ids and group the resulting bytes by significance.

    The high bytes then form runs of zeros, which shuffle compression almost eliminates.
    A delta that overflows wraps around, and wraps back when the deltas are summed.
    """
    return (
        np.diff(ids.astype(np.int64), prepend=0)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )


def _decode_ids(encoded: pa.Buffer) -> np.ndarray:
    return (
        np.frombuffer(encoded, np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view(np.int64)
        .cumsum()
    )


def _encode_dots(dots: np.ndarray) -> bytes:
    """Encode dot products as their non-zero values followed by a bitmap of their positions."""
    is_nonzero = dots != 0
    return dots[is_nonzero].tobytes() + np.packbits(is_nonzero).tobytes()


def _decode_dots(encoded: pa.Buffer, num_rows: int, num_cols: int) -> np.ndarray:
    dots, bitmap = np.split(
        np.frombuffer(encoded, np.uint8), [-math.ceil(num_rows * num_cols / 8)]
    )
    cells = np.zeros(num_rows * num_cols)
    cells[np.unpackbits(bitmap, count=len(cells)).view(bool)] = dots.view(float)
    return cells.reshape(num_rows, num_cols)


def make_run_ranker(bound: float, places: int) -> Callable:
    """Build the function that Spark applies to rank the pairs of one :func:`dense_runs` run."""

    def rank_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = pa.Table.from_batches(batches)
        left_id_chunks, right_id_chunks = (
            [_decode_ids(chunk.as_buffer()) for chunk in chunks[name]]
            for name in ("left_ids", "right_ids")
        )
        left_ids = np.unique(np.concatenate(left_id_chunks))
        right_ids = np.unique(np.concatenate(right_id_chunks))
        values = np.full((len(left_ids), len(right_ids)), LEFT_OUT)
        for rows, cols, chunk in zip(left_id_chunks, right_id_chunks, chunks["dots"]):
            cells = np.ix_(
                find_positions(left_ids, rows), find_positions(right_ids, cols)
            )
            values[cells] = _decode_dots(chunk.as_buffer(), len(rows), len(cols))
        for start, end in steps(np.full(len(left_ids), len(right_ids))):
            scores = np.where(values[start:end] > bound, values[start:end], LEFT_OUT)
            order = np.argsort(-score_keys(scores, places), axis=1, kind="stable")
            scores = np.take_along_axis(scores, order, axis=1)
            rows, ranks = nonzero_2d(scores > bound)
            yield pa.record_batch(
                {
                    "left_id": left_ids[start + rows],
                    "right_id": right_ids[order[rows, ranks]],
                    "dot": scores[rows, ranks],
                    "rank": ranks + 1,
                }
            )

    return rank_run


def best_per_left(tile: Tile, k: int | str, bound: float, places: int) -> ColumnBatches:
    """Yield the top ``k`` pairs per left vector, where ``k`` is a count or a column name."""
    k_per_vector = _resolve_k_per_vector(tile.left, k)
    for slab in tile.slabs():
        thresholds = tile.bounds(slab, bound)
        yield _gather_cells(
            slab, *top_k_cells(slab.values, k_per_vector[slab.span], thresholds, places)
        )


def _resolve_k_per_vector(vectors: pa.Table, k: int | str) -> np.ndarray:
    return vectors[k].to_numpy() if isinstance(k, str) else np.full(len(vectors), k)


def merge_best(
    found: ColumnBatches, left: pa.Table, floors: np.ndarray, k: int | str, places: int
) -> ColumnBatches:
    """Merge the top ``k`` pairs per left vector, raising its bound in ``floors`` in place.

    Pairs that belong to other vectors pass through unchanged.
    """
    ids = left["id"].to_numpy()
    k_per_vector = _resolve_k_per_vector(left, k)
    buffer, num_pending = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ], 0

    def prune_to_top_k() -> tuple[np.ndarray, ...]:
        rows, partner_ids, dots = map(np.concatenate, zip(*buffer))
        order = np.argsort(partner_ids)
        top_indices = order[
            top_k_positions(rows[order], dots[order], k_per_vector, places)
        ]
        rows = rows[top_indices]
        partner_ids = partner_ids[top_indices]
        dots = dots[top_indices]
        is_kth = (
            np.arange(len(rows)) - np.searchsorted(rows, rows) == k_per_vector[rows] - 1
        )
        floors[rows[is_kth]] = np.nextafter(dots[is_kth] - 2 * 10.0**-places, -np.inf)
        return rows, partner_ids, dots

    capacity = min(k_per_vector.sum(), _HELD_PAIRS)
    for vector_ids, partner_ids, dots in found:
        rows = find_positions(ids, vector_ids)
        in_left = rows >= 0
        if not in_left.all():
            yield vector_ids[~in_left], partner_ids[~in_left], dots[~in_left]
        buffer.append((rows[in_left], partner_ids[in_left], dots[in_left]))
        num_pending += len(buffer[-1][0])
        if num_pending > capacity // 2:
            buffer, num_pending = [prune_to_top_k()], 0
            if len(buffer[0][0]) > _HELD_PAIRS:
                yield ids[buffer[0][0]], *buffer[0][1:]
                buffer = [tuple(column[:0] for column in buffer[0])]
    rows, partner_ids, dots = prune_to_top_k()
    yield ids[rows], partner_ids, dots


def best_per_right(tile: Tile, k: int, bound: float, places: int) -> ColumnBatches:
    """Yield the top ``k`` pairs per right vector."""
    column_top_k = _ColumnTopK(tile, k, bound, places)
    for slab in tile.slabs():
        column_top_k.offer(slab)
    yield column_top_k.pairs()


def best_per_tag(tile: Tile, k: int, places: int) -> ColumnBatches:
    """For each tag of each left vector, yield the top ``k`` right vectors with that tag.

    The output columns are left id, tag, right id and weighted dot product.
    """
    left_tags = _build_tag_block(tile.left)
    inverted_index = (
        _build_tag_block(tile.right, "weights").transposed().sorted_by_row()
    )
    split_points = inverted_index.row_starts()[1:-1]
    cols_by_tag = np.split(inverted_index.cols, split_points)
    weights_by_tag = np.split(inverted_index.values, split_points)
    left_tags = left_tags._replace(
        cols=find_positions(inverted_index.row_ids, left_tags.col_ids)[left_tags.cols]
    )
    left_tags = left_tags.take(left_tags.cols >= 0)
    row_starts = left_tags.row_starts()
    k_per_entry = np.full(len(left_tags.rows), k)
    for slab in tile.slabs():
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for entry in range(row_starts[slab.span.start], row_starts[slab.span.stop]):
            tag = left_tags.cols[entry]
            dots = (
                slab.values[left_tags.rows[entry] - slab.first].take(cols_by_tag[tag])
                * weights_by_tag[tag]
            )
            kth_score = np.partition(dots, -k)[-k] if len(dots) > k > 0 else 0.0
            (selected,) = (
                dots > max(kth_score - max(kth_score, 1.0) * 2 * 10.0**-places, 0.0)
            ).nonzero()
            candidates.append(
                (
                    np.full(len(selected), entry),
                    cols_by_tag[tag][selected],
                    dots[selected],
                )
            )
        entries, cols, dots = map(np.concatenate, zip(*candidates))
        top_indices = top_k_positions(entries, dots, k_per_entry, places)
        top_entries = left_tags.take(entries[top_indices])
        yield top_entries.row_ids[top_entries.rows], top_entries.values, slab.col_ids[
            cols[top_indices]
        ], dots[top_indices]


def best_of_both(tile: Tile, k: int, bound: float, places: int) -> ColumnBatches:
    """Yield the top ``k`` pairs for each vector on either side, with that vector's id first."""
    column_top_k = _ColumnTopK(tile, k, bound, places)
    for slab in tile.slabs(both_orders=True):
        k_per_vector = np.full(len(slab.row_ids), k)
        thresholds = tile.bounds(slab, bound)
        yield _gather_cells(
            slab, *top_k_cells(slab.values, k_per_vector, thresholds, places)
        )
        if not tile.mirrored:
            column_top_k.offer(slab)
    left_ids, right_ids, dots = column_top_k.pairs()
    yield right_ids, left_ids, dots


class _ColumnTopK:
    """Accumulates the top ``k`` values in each column of a tile, one slab at a time."""

    def __init__(self, tile: Tile, k: int, bound: float, places: int):
        self.ids = tile.right["id"].to_numpy()
        self.k = k
        self.places = places
        self.floors = np.maximum(get_score_lower_bounds(tile.right), bound)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.untrimmed = 0

    def offer(self, slab: DenseChunk) -> None:
        rows, cols = nonzero_2d(slab.values > self.floors)
        self.found.append((slab.row_ids[rows], cols, slab.values[rows, cols]))
        self.untrimmed += len(rows)
        if self.untrimmed > 2 * self.k * len(self.ids):
            self.pairs()

    def pairs(self) -> tuple[np.ndarray, ...]:
        """Return the current top k as (left id, right id, dot product) and discard the rest."""
        left_ids, cols, dots = map(np.concatenate, zip(*self.found))
        top_indices = top_k_positions(
            cols, dots, np.full(len(self.ids), self.k), self.places
        )
        left_ids = left_ids[top_indices]
        cols = cols[top_indices]
        dots = dots[top_indices]
        self.found, self.untrimmed = [(left_ids, cols, dots)], 0
        # Later slabs have higher ids and lose ties, so they must exceed the k-th best score.
        is_kth = np.arange(len(cols)) - np.searchsorted(cols, cols) == self.k - 1
        self.floors[cols[is_kth]] = dots[is_kth]
        return left_ids, self.ids[cols], dots


def tally(tile: Tile, places: int) -> ColumnBatches:
    """Yield the count and sum of the positive dot products of each left vector.

    If there is a ``mark`` column, include only pairs that rank ahead of ``(mark, mark_id)``.
    """
    for slab in tile.slabs():
        mask = slab.values > 0
        if "mark" in tile.left.column_names:
            cutoff_keys = score_keys(
                tile.left["mark"].to_numpy()[slab.span, None], places
            )
            has_lower_id = (
                slab.col_ids < tile.left["mark_id"].to_numpy()[slab.span, None]
            )
            keys = score_keys(slab.values, places)
            mask &= (keys > cutoff_keys) | ((keys == cutoff_keys) & has_lower_id)
        yield slab.row_ids, mask.sum(axis=1), np.where(mask, slab.values, 0).sum(axis=1)


def count_above(tile: Tile, bounds: Sequence[float]) -> ColumnBatches:
    """Yield the index of each threshold in ``bounds`` and the number of pairs that exceed it."""
    for slab in tile.slabs():
        yield np.arange(len(bounds)), np.array(
            [(slab.values > bound).sum() for bound in bounds]
        )


def spanning_links(tile: Tile, bound: float) -> ColumnBatches:
    """Yield (id, root) edges for the connected components of the pairs above ``bound``."""
    left_ids = tile.left["id"].to_numpy()
    right_ids = tile.right["id"].to_numpy()
    ids = np.union1d(left_ids, right_ids)
    left_pos = find_positions(ids, left_ids)
    right_pos = find_positions(ids, right_ids)
    roots = np.arange(len(ids))
    for slab in tile.slabs():
        rows, cols = nonzero_2d(slab.values > bound)
        roots = union_components(roots, left_pos[slab.span][rows], right_pos[cols])
    is_non_root = ids != ids[roots]
    yield ids[is_non_root], ids[roots][is_non_root]


def merge_links(
    found: ColumnBatches, left: pa.Table, floors: np.ndarray
) -> ColumnBatches:
    """Merge edges from several tiles into at most one per id, preserving connected components."""
    edges = np.empty((2, 0), np.int64)
    for new_edges in found:
        endpoints = np.hstack([edges, new_edges])
        ids = np.unique(endpoints)
        roots = ids[
            union_components(np.arange(len(ids)), *np.searchsorted(ids, endpoints))
        ]
        edges = np.stack([ids, roots])[:, ids != roots]
    yield tuple(edges)
