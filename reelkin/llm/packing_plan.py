"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so both steps process identical sequences in batches.
Runtime and plan size depend on the capacity, not on the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of ``(length, piece count)`` runs, repeated for ``sequences`` sequences."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


class Slot(NamedTuple):
    """Placement of the pieces of one length ranked ``first_rank`` through ``last_rank``."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[Slot]:
    """Yield slots for all pieces, given the piece count per length. Ranks are 1-based."""
    fixed_patterns, remaining = fix_dominant_sets(histogram, capacity)
    assigned_counts, sequence_id = Counter(), 0
    for runs, num_sequences in fixed_patterns + best_fit(remaining, capacity):
        offset = 0
        for length, num_pieces in runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += num_pieces * num_sequences
            yield Slot(
                length,
                first_rank,
                assigned_counts[length],
                sequence_id,
                num_pieces,
                offset,
            )
            offset += length * num_pieces
        sequence_id += num_sequences


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction and return the fixed patterns and remaining counts.

    A set of up to three pieces is fixed if it dominates every other feasible set containing its
    first piece, which guarantees that some optimal packing includes that sequence.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, prev_num_fixed = [], -1
    while len(fixed_patterns) > prev_num_fixed:
        prev_num_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                completion = _find_dominant_completion(
                    counts, length, capacity - length
                )
                if completion is None:
                    break
                # Removing pieces adds no feasible sets, so this one stays dominant until exhausted.
                required = Counter([length, *completion])
                num_sequences = int(
                    min(
                        counts[size] // num_pieces
                        for size, num_pieces in required.items()
                    )
                )
                for size, num_pieces in required.items():
                    counts[size] -= num_pieces * num_sequences
                fixed_patterns.append(
                    PackingPattern(
                        tuple(sorted(required.items(), reverse=True)), num_sequences
                    )
                )
    return fixed_patterns, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_completion(
    counts: np.ndarray, length: int, free_space: int
) -> list[int] | None:
    """Return the provably optimal lengths to pack with a piece of ``length``, or None if unproven."""
    # Capping each count at three is enough to check whether three pieces fit.
    available = np.minimum(
        counts[: free_space + 1] - (np.arange(free_space + 1) == length), 3
    )
    sizes = np.repeat(np.arange(free_space + 1), available)
    if not len(sizes):
        return []
    largest = int(sizes[-1])
    if largest == free_space or len(sizes) == 1 or sizes[:2].sum() > free_space:
        return [largest]
    if len(sizes) > 2 and sizes[:3].sum() <= free_space:
        return None

    complement_idx = np.searchsorted(sizes, free_space - sizes, side="right") - 1
    smaller_idx = np.flatnonzero(complement_idx > np.arange(len(sizes)))
    if largest >= (sizes[smaller_idx] + sizes[complement_idx[smaller_idx]]).max():
        return [largest]
    # A pair dominates if both its larger and its smaller piece are maximal over all feasible pairs.
    max_smaller = int(sizes[smaller_idx[-1]])
    return [largest, max_smaller] if largest + max_smaller <= free_space else None


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can fit it."""
    open_bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(open_bins, (length,))
            empty_bin = capacity, PackingPattern((), 0)
            free_space, (runs, num_sequences) = (
                open_bins.pop(index) if index < len(open_bins) else empty_bin
            )
            # The chosen sequence remains the best fit until no more pieces of this length fit.
            num_pieces = min(free_space // length, remaining)
            num_filled = min(remaining // num_pieces, num_sequences or remaining)
            remaining -= num_pieces * num_filled
            extended_pattern = PackingPattern((*runs, (length, num_pieces)), num_filled)
            bisect.insort(
                open_bins, (free_space - num_pieces * length, extended_pattern)
            )
            if num_sequences > num_filled:
                bisect.insort(
                    open_bins,
                    (free_space, PackingPattern(runs, num_sequences - num_filled)),
                )
    return [pattern for _, pattern in open_bins]
