"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The text that a task works on at a time, unless a single row is longer.
CHUNK_BYTES = 2_000_000
# By byte value: whether it is ASCII white space, that is a space or tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def with_memory_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's batches, with freed memory given back to the system before and after them.

    Workers are reused, and each would otherwise stay as large as its largest task ever made it.
    """
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    # The system pool stands for the C allocator, which NumPy and the tokenizers use too.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into parts with about ``limit`` bytes in ``column``."""
    for batch in with_memory_release(batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_runs(sizes_to_offsets(sizes)[:-1] // limit):
            yield batch.slice(start, end - start)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of some parallel arrays takes a new value."""
    fresh = np.ones(len(keys[0]), bool)
    fresh[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(fresh)


def iter_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each stretch in which some parallel arrays keep their values."""
    starts = run_starts(*keys).tolist()
    return zip(starts, [*starts[1:], len(keys[0])])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item begins when all are laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, by the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """The hashes of word sequences that are each one word longer."""
    return mix64(hashes * _GOLDEN_GAMMA + next_words)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` values from each position on, with zeros after the end."""
    grams = hashes.copy()
    for step in range(1, size):
        grams *= _GOLDEN_GAMMA
        grams[:-step] += hashes[step:]
    return mix64(grams)


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The slices of a numeric array between consecutive offsets, as raw bytes."""
    ends = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def from_binary_column(
    column: pa.Array, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets in a column of raw bytes: the reverse of :func:`binary_column`."""
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(dtype)
    return values, (ends - ends[0]) // values.itemsize


@dataclass(frozen=True)
class Words:
    """Words as spans of ``data``, which holds the bytes of all texts with a space after each.

    Text ``i`` begins at ``origins[i]`` and has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> "Words":
        """Split texts at the bytes marked in ``separators``. A null text has no words."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        data, origins = from_binary_column(
            pc.binary_join_element_wise(texts, b"", b" "), np.uint8
        )
        edges = np.flatnonzero(np.diff(separators.take(data), prepend=True))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, origins, starts, ends, np.searchsorted(starts, origins))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def gram_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words that begin ``size`` consecutive words of one text, and their number by text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def spellings(self) -> pa.Array:
        """The bytes of each word."""
        edges = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return to_binary_column(self.data, edges).take(np.arange(0, len(edges) - 1, 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taking eight bytes at a step."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def part(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            left = ends - starts
            value = eights[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return mix64(value + left.view(np.uint64) * _GOLDEN_GAMMA)

        hashes = part(self.starts, self.ends)
        long = np.flatnonzero(self.ends - self.starts > 8)
        more = (self.ends[long] - self.starts[long] - 1) // 8
        owner = np.repeat(long, more)
        np.add.at(
            hashes,
            owner,
            part(self.starts[owner] + 8 * concat_ranges(1, more), self.ends[owner]),
        )
        return hashes
