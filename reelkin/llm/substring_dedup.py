"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is the minimum hash of its short word n-grams, so identical windows have the
same minimiser and adjacent windows usually share one. A run of windows with the same minimiser (a
super-k-mer) is shuffled to that minimiser's bucket as a single string, about 1/15 the size of its
individual windows. Sorting the windows in each bucket then groups the exact duplicates.

Only runs whose minimiser occurs in multiple documents are shuffled. Skewed buckets are salted into
parts, and the earliest occurrences in each part are then compared across parts by SHA-256 digest.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.frames import (
    unique_column_name,
    align_batches_to_groups,
    with_computed_columns,
)
from reelkin.llm.words import (
    Words,
    split_batches,
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from reelkin.operators.joins import broadcast_if_small, with_group_totals
from reelkin.sources.scratch import materialize_with_metrics, materialize_to_parquet

# Long enough that documents rarely share a minimiser by chance.
MINIMISER_WORDS = 10
# Target number of runs in each part of a salted bucket.
PART_RUNS = 1000

_TEXT = ["doc_id", "text_key"]
_RUN_SCHEMA = (
    "doc_id bigint, text_key bigint, minimiser bigint, start int, offset int, size int"
)
_PACKED_SCHEMA = (
    "doc_id bigint, text_key bigint, minimiser bigint, part int, start int, run binary"
)
_FINDING_SCHEMA = "doc_id bigint, text_key bigint, start int, end int, digest binary"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return every ``(doc_id, text, ...)`` row with duplicate passages removed from ``text``.

    Text is split on ASCII whitespace without normalisation. A word is removed if it belongs to a
    sequence of ``window`` words that also occurs in the input text of a document with a lower id.
    Whitespace around the remaining words is preserved. Adds ``n_words``, ``n_removed`` and
    ``removed`` (the removed spans, as word positions), replacing any columns with those names.

    Null text has no words and stays null; text with every word removed becomes empty. Rows with a
    null id are excluded from matching. Rows that share an id are not deduplicated against each
    other, so duplicate rows get the same result. Other columns pass through.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_id = F.col("doc_id").cast("bigint")
    text_key = F.xxhash64("text")
    texts = documents.select(doc_id, text_key.alias("text_key"), "text").filter(
        doc_id.isNotNull()
    )
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    duplicates, metrics = materialize_with_metrics(
        _find_repeated_spans(texts, window).groupBy(*_TEXT).agg(spans),
        spans=F.sum(F.size("spans")),
    )

    temp_name = unique_column_name(documents, "repeats")
    match_col = F.col(temp_name)
    duplicates = broadcast_if_small(
        duplicates.select(F.struct("*").alias(temp_name)), metrics["spans"]
    )
    join_condition = (match_col["doc_id"] == doc_id) & (
        match_col["text_key"] == text_key
    )
    joined = documents.join(duplicates, join_condition, "left")
    deduplicated = with_computed_columns(
        joined,
        _remove_spans_from_batches,
        _RESULT_SCHEMA,
        text=F.col("text"),
        spans=match_col["spans"],
    )
    return deduplicated.drop(temp_name)


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Find word spans whose windows also occur in earlier documents. Spans may overlap."""
    findings = materialize_to_parquet(
        _find_shared_runs(texts, window)
        .repartition("minimiser", "part")
        .sortWithinPartitions("minimiser", "part")
        .mapInArrow(partial(_classify_windows, window=window), _FINDING_SCHEMA),
        "window-findings",
    )
    is_candidate = F.col("digest").isNotNull()
    candidates = with_group_totals(
        findings.filter(is_candidate), "digest", earliest=F.min("doc_id")
    )
    duplicates = candidates.filter(F.col("doc_id") > F.col("earliest")).drop("earliest")
    return findings.filter(~is_candidate).unionByName(duplicates)


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return packed runs whose minimiser occurs in multiple documents. Part 0 means unsalted."""
    runs = materialize_to_parquet(
        texts.mapInArrow(partial(_find_runs, window=window), _RUN_SCHEMA), "runs"
    )
    runs_with_stats = with_group_totals(
        runs,
        "minimiser",
        runs=F.count("*"),
        first=F.min("doc_id"),
        last=F.max("doc_id"),
    )
    num_parts = F.ceil(F.col("runs") / PART_RUNS)
    salt = F.when(
        num_parts > 1, 1 + F.pmod(F.xxhash64(*_TEXT, "start"), num_parts)
    ).otherwise(0)
    run = F.struct(
        "minimiser", salt.cast("int").alias("part"), "start", "offset", "size"
    )
    shared_runs = runs_with_stats.filter(F.col("first") < F.col("last"))
    runs_by_text = materialize_to_parquet(
        shared_runs.groupBy(*_TEXT).agg(F.collect_set(run).alias("runs")), "shared-runs"
    )
    candidate_ids = broadcast_if_small(
        runs_by_text.select("doc_id"), runs_by_text.count()
    )
    return (
        texts.join(candidate_ids, "doc_id", "left_semi")
        .dropDuplicates(_TEXT)
        .join(runs_by_text, _TEXT)
        .mapInArrow(_pack_runs, _PACKED_SCHEMA)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values by repeatedly doubling the width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run's minimiser, first word position and byte range within its text."""
    ngram_size = min(MINIMISER_WORDS, window)
    for chunk in split_batches(batches):
        words = Words.split(chunk["text"])
        window_starts, window_counts = words.gram_starts(window)
        if not len(window_starts):
            continue
        minimisers = _sliding_minimum(
            hash_ngrams(words.hashes(), ngram_size), window - ngram_size + 1
        )[window_starts]
        rows = np.repeat(np.arange(len(chunk)), window_counts)
        starts = run_starts(rows, minimisers)
        # Repetitive text can keep the same minimiser indefinitely, so split long runs.
        split_counts = (np.diff(starts, append=len(window_starts)) - 1) // window + 1
        starts = np.repeat(starts, split_counts) + window * concat_ranges(
            0, split_counts
        )
        rows, first_words = rows[starts], window_starts[starts]
        last_words = (
            first_words + np.diff(starts, append=len(window_starts)) + window - 2
        )
        columns = {
            "start": first_words - words.bounds[rows],
            "offset": words.starts[first_words] - words.origins[rows],
            "size": words.ends[last_words] - words.starts[first_words],
        }
        yield pa.record_batch(
            {name: chunk[name].take(rows) for name in _TEXT}
            | {"minimiser": minimisers[starts].view(np.int64)}
            | {name: values.astype(np.int32) for name, values in columns.items()}
        )


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        runs = chunk["runs"].flatten()
        rows = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
        offsets, sizes = (
            runs.field(name).to_numpy().tolist() for name in ("offset", "size")
        )
        packed = [
            texts[row][offset : offset + size]
            for row, offset, size in zip(rows, offsets, sizes)
        ]
        yield pa.record_batch(
            {name: chunk[name].take(rows) for name in _TEXT}
            | {name: runs.field(name) for name in ("minimiser", "part", "start")}
            | {"run": pa.array(packed, pa.binary())}
        )


def _classify_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate spans, and candidate windows with a digest to match across parts."""
    for batch in align_batches_to_groups(
        split_batches(batches, column="run"), ["minimiser", "part"]
    ):
        encoded_runs = batch["run"].dictionary_encode()
        words = Words.split(encoded_runs.dictionary)
        word_bytes = words.spellings()
        window_starts, window_counts = words.gram_starts(window)
        word_ids = sliding_window_view(
            word_bytes.dictionary_encode().indices.to_numpy(), window
        )[window_starts]
        _, group_ids = np.unique(
            word_ids.view(f"V{word_ids.itemsize * window}").ravel(), return_inverse=True
        )

        run_ids = encoded_runs.indices.to_numpy()
        window_indices = concat_ranges(
            sizes_to_offsets(window_counts)[run_ids], window_counts[run_ids]
        )
        rows = np.repeat(np.arange(len(batch)), window_counts[run_ids])
        starts = concat_ranges(batch["start"].to_numpy(), window_counts[run_ids])
        doc_ids = batch["doc_id"].to_numpy()[rows]
        group_ids = group_ids[window_indices]
        min_doc_ids = np.full(len(window_starts), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids]

        boundaries = run_starts(rows, is_duplicate)
        lengths, indices = (
            np.diff(boundaries, append=len(rows))[is_duplicate[boundaries]],
            boundaries[is_duplicate[boundaries]],
        )
        yield _build_span_batch(
            batch,
            rows[indices],
            starts[indices],
            lengths + window - 1,
            [None] * len(indices),
        )

        indices = np.flatnonzero(~is_duplicate & (batch["part"].to_numpy()[rows] > 0))
        word_bytes = word_bytes.to_pylist() if len(indices) else []
        digests = [
            hashlib.sha256(b" ".join(word_bytes[start : start + window])).digest()[:16]
            for start in window_starts[window_indices[indices]].tolist()
        ]
        yield _build_span_batch(batch, rows[indices], starts[indices], window, digests)


def _build_span_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    digests: list[bytes | None],
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _TEXT}
        | {"start": starts.astype(np.int32), "end": (starts + lengths).astype(np.int32)}
        | {"digest": pa.array(digests, pa.binary())}
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = Words.split(chunk["text"])
        has_spans = chunk["spans"].is_valid()
        cleaned_texts, removed = [], [[] for _ in range(len(chunk))]
        for row in np.flatnonzero(has_spans):
            removed[row] = _merge_spans(chunk["spans"][row].values)
            cleaned_texts.append(_remove_word_spans(words, row, removed[row]))
        texts = chunk["text"].cast(pa.string())
        yield pa.record_batch(
            {
                "text": pc.replace_with_mask(
                    texts, has_spans, pa.array(cleaned_texts, pa.string())
                ),
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed
                ],
                "removed": pa.array(removed, _SPANS),
            }
        )


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    starts = spans.field("start").to_numpy()
    max_ends = np.maximum.accumulate(spans.field("end").to_numpy())
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_ends[np.append(gaps, -1)].tolist(),
        )
    )


def _remove_word_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    """Remove word spans from a row's text, along with the whitespace on one side of each span."""
    word_start, word_end = words.bounds[row : row + 2]
    position = words.origins[row]
    stop = words.origins[row + 1] - 1
    fragments = []
    for start, end in spans:
        if word_start + end < word_end:
            fragments.append(words.data[position : words.starts[word_start + start]])
            position = words.starts[word_start + end]
        else:
            stop = words.ends[word_start + start - 1] if start else position
    return b"".join([*fragments, words.data[position:stop]])
