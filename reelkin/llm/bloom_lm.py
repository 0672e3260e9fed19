"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Following Talbot and Osborne (2007), each count is quantized to a level on a logarithmic scale, and
an n-gram of level q is inserted into the filter q times, as the events (n-gram, 1) to (n-gram, q).
A lookup probes successive levels until an event is absent. The filter does not store the n-grams
themselves, uses under two bytes per n-gram, and may overestimate a level but never underestimates.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.model_shards import ModelShards, partition_by_shard, find_keys
from reelkin.llm.words import (
    Words,
    from_binary_column,
    split_batches,
    extend,
    mix64,
    concat_ranges,
    run_starts,
    iter_runs,
)
from reelkin.session import MAX_TASKS

# Bytes of training text per filter shard, counted once per n-gram order.
SHARD_TEXT_BYTES = 32_000_000
# Number of partial counts a task buffers before merging them.
PENDING_COUNTS = 2_000_000
# With five bits set per event in one 64-bit block, the false positive rate is about 1%.
BITS_PER_EVENT = 12
BITS_SET = 5

_END_OF_TEXT = np.uint64(1)

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Encodes and looks up quantized counts in a Bloom filter with 64-bit blocks."""

    base: float

    def floors(self) -> np.ndarray:
        """Return the minimum count of each quantization level, starting at level 1."""
        return np.unique(np.ceil(self.base ** np.arange(math.log(2**63, self.base))))

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        levels = np.searchsorted(self.floors(), counts, side="right")
        blocks = np.zeros(math.ceil(levels.sum() * BITS_PER_EVENT / 64), np.uint64)
        events = extend(
            np.repeat(keys, levels), concat_ranges(1, levels).view(np.uint64)
        )
        np.bitwise_or.at(blocks, *self._bits(events, len(blocks)))
        return blocks

    def read(self, blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the geometric midpoint of its level, or 0 if absent."""
        min_counts = self.floors()
        midpoints = np.append(0, np.sqrt(min_counts[:-1] * (min_counts[1:] - 1)))
        levels = np.zeros(len(keys), np.int64)
        active_idx = np.arange(len(keys))
        num_probed = 0
        while len(active_idx) and num_probed < len(min_counts):
            # Fewer keys remain after each round, so double the total number of levels probed.
            probe_levels = np.arange(
                num_probed + 1, max(2 * num_probed, 1) + 1, dtype=np.uint64
            )
            block_idx, masks = self._bits(
                extend(keys[active_idx], probe_levels[:, None]), len(blocks)
            )
            prefix_hits = np.logical_and.accumulate(blocks[block_idx] & masks == masks)
            levels[active_idx] += prefix_hits.sum(axis=0)
            active_idx = active_idx[prefix_hits[-1]]
            num_probed = num_probed + len(probe_levels)
        return midpoints.take(levels, mode="clip")

    @staticmethod
    def _bits(events: np.ndarray, block_count: int) -> tuple[np.ndarray, np.ndarray]:
        masks = np.zeros_like(events)
        for hash_idx in range(BITS_SET):
            masks |= np.uint64(1) << (events >> 6 * hash_idx & 63)
        return ((events >> 32) * np.uint64(block_count) >> 32).view(np.int64), masks


@dataclass(frozen=True)
class _BloomScorer:
    order: int
    prior: float
    bloom: LogFrequencyFilter
    tokens: int
    vocabulary: int

    schema = "n_tokens bigint, n_known bigint, base_score double, score double"

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _compute_ngram_keys(texts, self.order)

    def answer(self, shard: bytes, keys: np.ndarray) -> np.ndarray:
        lookup_results = np.zeros((len(keys), 2))
        if shard:
            offsets = np.frombuffer(shard, np.int64, 3)
            content = np.frombuffer(shard, np.uint64, offsets[-1], offsets.nbytes)
            blocks, unigram_keys, distinct_counts = np.split(content, offsets[:-1])
            codes = np.frombuffer(
                shard,
                _count_code_dtype(distinct_counts),
                offset=offsets.nbytes + content.nbytes,
            )
            lookup_results[:, 0] = self.bloom.read(blocks, keys)
            found, positions = find_keys(unigram_keys, keys)
            lookup_results[found, 1] = distinct_counts[codes[positions]]
        return lookup_results

    def scores(
        self, lookup_results: np.ndarray, bounds: np.ndarray
    ) -> dict[str, np.ndarray]:
        approx_counts = lookup_results[0]
        exact_counts = lookup_results[1, 0]
        doc_starts = bounds[:-1]
        normalizer = self.tokens + 0.5 * (self.vocabulary + 1)
        counts = approx_counts[0]
        probs = np.minimum((counts + 0.5) / normalizer, 1)
        for n in range(2, self.order + 1):
            # The only context for a document's first token is a single end-of-text token.
            context_counts = np.roll(counts, 1)
            context_counts[doc_starts] = counts[-1] if n == 2 else 0
            # An n-gram cannot outnumber its prefix or suffix; capping fixes many false positives.
            counts = np.minimum(
                approx_counts[n - 1], np.minimum(counts, context_counts)
            )
            prior_weight = self.prior * np.sqrt(np.maximum(context_counts, 1))
            probs = (counts + prior_weight * probs) / (context_counts + prior_weight)
        return {
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(exact_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + 0.5) / normalizer), doc_starts
            ),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }


@dataclass(frozen=True)
class BloomLanguageModel:
    """An n-gram language model backed by a sharded Bloom filter.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end-of-text token.
    """

    shards: ModelShards
    scorer: _BloomScorer

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        order: int = 2,
        base: float = 1.1,
        prior: float = 50.0,
    ) -> "BloomLanguageModel":
        """Train on all n-grams up to ``order`` in the ``text`` column, including duplicate rows.

        Counts are quantized to powers of ``base``. Each order is smoothed with a Dirichlet prior
        centered on the next lower order. Its weight is ``prior`` times the square root of the
        context count, because frequent contexts continue to be followed by unseen words.

        Tasks pre-aggregate counts before the shuffle, so frequent n-grams do not become hot keys.
        The filter grows with the number of distinct n-grams to keep its false positive rate stable.
        """
        if order < 1 or base <= 1 or prior <= 0:
            raise ValueError("order must be at least 1, base above 1 and prior above 0")
        texts_df = documents.select("text")
        text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shard_count = text_bytes * order // SHARD_TEXT_BYTES + 1
        bloom = LogFrequencyFilter(base)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, counts in _count_partition_ngrams(batches, order):
                yield pa.record_batch(
                    partition_by_shard(
                        keys, shard_count, counts=counts.astype(np.uint32)
                    )
                )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, (keys, counts) in _sum_counts_by_shard(batches):
                yield _serialize_shard(shard, keys, counts, bloom)

        shards_df = (
            texts_df.mapInArrow(count_ngrams, "shard int, keys binary, counts binary")
            .repartitionById(min(shard_count, MAX_TASKS), "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                build_shards,
                "shard int, content binary, tokens bigint, vocabulary bigint",
            )
        )
        shards = ModelShards.store(shards_df, shard_count)
        token_count, vocab_size = shards.table.agg(
            F.sum("tokens"), F.sum("vocabulary")
        ).first()
        return cls(
            shards, _BloomScorer(order, prior, bloom, token_count or 0, vocab_size or 0)
        )

    @property
    def train_tokens(self) -> int:
        return self.scorer.tokens

    def score(
        self,
        documents: DataFrame,
        passthrough_cols: Sequence[Column | str] = ("doc_id",),
    ) -> DataFrame:
        """Score each document under the model.

        Returns ``passthrough_cols``, then ``n_tokens, n_known, base_score, score, perplexity``.
        ``score`` is the log10 probability of the whole text, using only Bloom filter lookups.
        ``base_score`` is a baseline from an add-half smoothed unigram model with exact counts, and
        ``n_known`` counts the tokens seen in training. Words are identified by a 63-bit hash.

        Null text is treated as empty and has only the end-of-text token. Rows are scored
        independently, so null and duplicate ids pass through. Other columns are ignored. A model
        trained on an empty corpus gives a score of 0.
        """
        scored_df = self.shards.score(documents, self.scorer, passthrough_cols)
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash keys, indexed by order and end position, and document token offsets.

    Unigram keys are odd and all other keys are even.
    """
    words = Words.split(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes(), words.bounds[1:], _END_OF_TEXT)
    bounds = words.bounds + np.arange(len(words.bounds))
    keys = np.empty((order, len(tokens)), np.uint64)
    keys[0] = mix64(tokens) | 1
    for context_len in range(1, order):
        context_keys = np.roll(keys[context_len - 1], 1)
        context_keys[bounds[:-1]] = context_len
        keys[context_len] = extend(context_keys, tokens) & ~np.uint64(1)
    return keys, bounds


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    sort_idx = np.argsort(keys, kind="stable")
    starts = run_starts(keys[sort_idx])
    return keys[sort_idx[starts]], np.add.reduceat(
        counts[sort_idx], starts, dtype=np.int64
    )


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[NgramCounts]:
    partial_counts, num_ngrams = [], 0
    for chunk in split_batches(batches):
        keys, _ = _compute_ngram_keys(chunk["text"], order)
        partial_counts.append(np.unique(keys, return_counts=True))
        num_ngrams += keys.size
        # The second limit keeps every count within 32 bits.
        if (
            sum(len(part_keys) for part_keys, _ in partial_counts) > PENDING_COUNTS
            or num_ngrams > 2**30
        ):
            yield _merge_counts(partial_counts)
            partial_counts, num_ngrams = [], 0
    if partial_counts:
        yield _merge_counts(partial_counts)


def _sum_counts_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, NgramCounts]]:
    """Aggregate partial counts and yield the totals per shard. Input must be sorted by shard."""
    current_shard, partial_counts = None, []
    for batch in split_batches(batches, column="keys"):
        shards = batch["shard"].to_numpy()
        for start, end in iter_runs(shards):
            if partial_counts and shards[start] != current_shard:
                yield current_shard, _merge_counts(partial_counts)
                partial_counts = []
            current_shard = int(shards[start])
            keys, _ = from_binary_column(batch["keys"][start:end], np.uint64)
            partial_counts.append(
                (keys, from_binary_column(batch["counts"][start:end], np.uint32)[0])
            )
            if (
                sum(len(part_keys) for part_keys, _ in partial_counts[1:])
                > PENDING_COUNTS
            ):
                partial_counts = [_merge_counts(partial_counts)]
    if partial_counts:
        yield current_shard, _merge_counts(partial_counts)


def _count_code_dtype(distinct_counts: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(distinct_counts))


def _serialize_shard(
    shard: int, keys: np.ndarray, counts: np.ndarray, bloom: LogFrequencyFilter
) -> pa.RecordBatch:
    """Serialize a shard into a single-row batch.

    The ``content`` layout is: section end offsets, Bloom filter blocks, unigram keys, distinct
    unigram counts, and dictionary codes that map each unigram to its count.
    """
    is_unigram = keys & 1 == 1
    unigram_keys = keys[is_unigram]
    unigram_counts = counts[is_unigram]
    distinct_counts, codes = np.unique(unigram_counts, return_inverse=True)
    sections = [bloom.build(keys, counts), unigram_keys, distinct_counts]
    content = [
        np.cumsum(list(map(len, sections))),
        *sections,
        codes.astype(_count_code_dtype(distinct_counts)),
    ]
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "content": [b"".join(section.tobytes() for section in content)],
            "tokens": [int(unigram_counts.sum())],
            "vocabulary": [len(unigram_keys)],
        }
    )
