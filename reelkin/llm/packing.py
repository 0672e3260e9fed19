"""Pack tokenized documents into training sequences, aiming to minimize the sequence count.

Packing is planned for the whole corpus from the histogram of piece lengths, which has at most
``capacity`` rows. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelkin.llm.packing_plan import Slot, plan_slots
from reelkin.llm.segments import SegmentEncoder, cache_per_worker, partition_plain_words
from reelkin.llm.words import to_binary_column, split_batches, concat_ranges
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.ranking import rank_rows
from reelkin.sources.scratch import materialize_to_parquet

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Maximum number of segments per tokenizer call.
SEGMENTS_PER_CALL = 256


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: Path | str,
    eos_token_id: int,
    capacity: int = 4096,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``(doc_id, piece, start, length, ids)`` pieces.

    Each text is encoded in full with a ``tokenizers`` file, and ``eos_token_id`` is appended. The
    tokenizer must split words from whitespace and punctuation. Only documents longer than
    ``capacity`` are split, into pieces of that length plus a remainder. ``ids`` holds little-endian
    uint32 values.

    Null text is treated as empty and yields one piece containing only ``eos_token_id``. Rows are
    processed independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: build_segment_encoder(tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            ids, bounds = get_encoder().encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id).astype("<u4", copy=False)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = (doc_lengths - 1) // capacity + 1
            row_idx = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            offsets = np.append(
                bounds[row_idx] + row_idx + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(offsets),
                    "ids": to_binary_column(ids, offsets),
                }
            )

    texts_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def pack(pieces_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``(doc_id, piece, length, ...)`` row.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of
    equal length are assigned in order of ``doc_id`` (nulls first) and ``piece``, and duplicate rows
    each get their own position. Other columns pass through unless an output column replaces them.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces_df.sparkSession
    indexed_df = pieces_df.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
    )
    indexed_df = materialize_to_parquet(indexed_df, "pieces")
    keys_df = indexed_df.select("row.length", "row.doc_id", "row.piece", "serial")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keys_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    plan = np.array(list(plan_slots(histogram, capacity)), np.int64).reshape(
        -1, len(Slot._fields)
    )
    slots_df = spark.createDataFrame(pa.table(dict(zip(Slot._fields, plan.T))))
    order_cols = [F.col(name) for name in ("doc_id", "piece", "serial")]
    ranked_df = rank_rows(keys_df, ["length"], order_cols)
    index_in_slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + index_in_slot % F.col("per_sequence") * F.col(
        "length"
    )
    assignments_df = (
        ranked_df.join(broadcast_if_small(slots_df, len(plan)), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select("serial", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    packed_df = indexed_df.join(
        broadcast_if_small(assignments_df, sum(histogram.values())), "serial"
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, doc_ids, offsets, ids)`` training sequences."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def build_segment_encoder(tokenizer_json: str) -> SegmentEncoder:
    """Build an encoder that tokenizes uncached segments using a JSON tokenizer definition."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
    vocab = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocab.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
    ] = True

    def encode_pretokenized(segments: Sequence[str]) -> pa.Array:
        encoding = tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        return to_binary_column(np.array(encoding.ids, np.uint32), bounds)

    def encode_joined(words: Sequence[str]) -> pa.Array:
        """Encode words as one string. Twice as fast, but requires an end-of-word suffix."""
        (encoding,) = tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        bounds = np.flatnonzero(np.append(True, is_word_end[ids]))
        return (
            to_binary_column(ids, bounds)
            if len(bounds) == len(words) + 1
            else encode_pretokenized(words)
        )

    def encode_uncached(segments: pa.Array) -> pa.Array:
        words, other_segments, inverse = partition_plain_words(segments)
        encoded = [
            *map(
                encode_joined if suffix else encode_pretokenized,
                batched(words, SEGMENTS_PER_CALL),
            ),
            *map(encode_pretokenized, batched(other_segments, SEGMENTS_PER_CALL)),
        ]
        return pa.concat_arrays(encoded).take(inverse)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return SegmentEncoder(encode_uncached, added_tokens)
