import functools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import queries
from reelkin.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack,
    build_segment_encoder,
)
from reelkin.llm.packing_plan import best_fit, fix_dominant_sets, plan_slots
from reelkin.llm.segments import resolve_tokenizer_path
from tests.llm.corpora import FRAGMENTS, EDGE_CASE_TEXTS, make_documents_df


def min_sequence_count(lengths, capacity):
    @functools.cache
    def min_bins(index, remaining_capacities):
        if index == len(lengths):
            return len(remaining_capacities)
        next_states = [(*remaining_capacities, capacity - lengths[index])] + [
            (
                *remaining_capacities[:i],
                remaining - lengths[index],
                *remaining_capacities[i + 1 :],
            )
            for i, remaining in enumerate(remaining_capacities)
            if remaining >= lengths[index]
        ]
        return min(min_bins(index + 1, tuple(sorted(state))) for state in next_states)

    return min_bins(0, ())


@functools.cache
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))


@functools.cache
def encoder():
    return build_segment_encoder(library().to_str())


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(
            [*library().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def validate_packed_sequences(packed_rows, capacity):
    """Assert that pieces are contiguous and within capacity, and return them by sequence in offset order."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(7, 14), max_size=10))
def test_dominance_reduction_preserves_optimality(lengths):
    fixed_patterns, remaining = fix_dominant_sets(Counter(lengths), 30)
    packed_lengths = [
        size
        for runs, repeats in fixed_patterns
        for size, count in runs
        for _ in range(count * repeats)
    ]
    assert Counter(packed_lengths) + Counter(remaining) == Counter(lengths)
    assert all(
        sum(size * count for size, count in runs) <= 30 for runs, _ in fixed_patterns
    )
    sequence_count = sum(repeats for _, repeats in fixed_patterns) + min_sequence_count(
        list(Counter(remaining).elements()), 30
    )
    assert sequence_count == min_sequence_count(lengths, 30)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(1, 6), max_size=80))
def test_batched_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max([load for load in loads if load + length <= 30], default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    patterns = best_fit(Counter(lengths), 30)
    actual_loads = [
        sum(map(math.prod, runs)) for runs, repeats in patterns for _ in range(repeats)
    ]
    assert sorted(actual_loads) == sorted(loads)


def test_dominance_reduction_uses_fewer_sequences_than_best_fit():
    histogram = {40: 2 * 10**12, 30: 4 * 10**12}
    assert sum(repeats for _, repeats in best_fit(histogram, 100)) > 2.3 * 10**12
    assert fix_dominant_sets(histogram, 100) == ([(((40, 1), (30, 2)), 2 * 10**12)], {})


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**11 // (length + 7) for length in range(1, 4097)}
    slots = list(plan_slots(histogram, 4096))
    assert (
        len(slots) < 50_000
        and {slot.length: slot.last_rank for slot in slots} == histogram
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_segment_encoding_matches_full_text_encoding(texts):
    token_ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            token_ids[start:end].tolist()
            == library().encode(text, add_special_tokens=False).ids
        )


def test_edge_case_rows_are_split_packed_and_assembled(spark, any_limits):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows),
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
        64,
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "'x' AS rank", "'x' AS serial", "'x' AS offset"), 64
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_chunks(rows, 64)
    )
    expected = {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in validate_packed_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack(queries.tokenize_documents(make_documents_df(spark, [])))
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            64,
        )


def test_query_matches_reference_tokenizer_and_packs_near_optimally(spark, data_dirs):
    table = pq.read_table(f"{data_dirs['sf0.01']}/documents.parquet").to_pydict()
    pieces = reference_chunks(zip(table["doc_id"], table["text"]), 4096)
    packed_rows = queries.packed_pieces(spark, data_dirs["sf0.01"]).collect()
    expected = [(*key, zlib.crc32(token_bytes)) for *key, token_bytes in pieces]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 4096)
    assert len(validate_packed_sequences(packed_rows, 4096)) <= lower_bound + 1
