"""Self-join documents on the Jaccard similarity of their word shingles.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Documents that share a MinHash band
form candidate pairs. Their signatures are compared incrementally, and a pair is pruned as soon as
its posterior probability of reaching the threshold falls below a tolerance. The remaining pairs
are verified against their shingle sets.

Pruning needs only signatures. The remaining pairs form connected components, and each document's
shingles are shuffled once, by component, regardless of how many bands and candidates it has.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.frames import with_computed_columns
from reelkin.llm.linking import (
    Pairs,
    collapse_exact_duplicates,
    link_within_groups,
    assign_clusters,
)
from reelkin.llm.words import (
    Words,
    to_binary_column,
    from_binary_column,
    split_batches,
    extend,
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    iter_runs,
)
from reelkin.operators.components import connected_components
from reelkin.operators.joins import broadcast_if_small, with_group_totals
from reelkin.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_to_parquet,
)

# A signature has VERIFICATION_STEPS * STEP_VALUES MinHash values, each truncated to 16 bits.
VERIFICATION_STEPS = 5
STEP_VALUES = 32
NUM_HASHES = VERIFICATION_STEPS * STEP_VALUES
# Chunk sizes chosen so that the working set fits in the CPU cache.
SIGNATURE_CHUNK_BYTES = 400_000
PAIRS_PER_CHUNK = 65_536
SHINGLES_PER_CHUNK = 2048

_SIGNATURE_BYTES = 2 * NUM_HASHES


def similarity_posterior(matches: int, hashes_compared: int, threshold: float) -> float:
    """Return the probability that similarity is at least ``threshold``, given a uniform prior.

    The posterior is Beta(matches + 1, mismatches + 1), whose upper tail is a binomial sum.
    """
    trials = hashes_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@dataclass(frozen=True)
class Matcher:
    """Executor-side join logic. An item's data is its signature followed by optional shingles."""

    shingle_words: int
    threshold: float
    band_values: int
    least_matches: tuple[int, ...]

    @classmethod
    def of(cls, shingle_words: int, threshold: float, tolerance: float) -> "Matcher":
        """Choose the widest bands whose false negative rate at the threshold meets the tolerance."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )
        band_widths = [
            width
            for width in range(1, NUM_HASHES + 1)
            if (1 - threshold**width) ** (NUM_HASHES // width) <= tolerance
        ]
        if not band_widths:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot meet this tolerance at this threshold"
            )
        min_matches = [
            next(
                (
                    m
                    for m in range(hash_count)
                    if similarity_posterior(m, hash_count, threshold) >= tolerance
                ),
                hash_count,
            )
            for hash_count in range(STEP_VALUES, NUM_HASHES + 1, STEP_VALUES)
        ]
        return cls(shingle_words, threshold, max(band_widths), tuple(min_matches))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit shingle hashes and the shingle count per text."""
        words = Words.split(texts)
        size = self.shingle_words
        # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
        starts = words.bounds[:-1] + size * np.arange(len(texts))
        padded_hashes = np.zeros(len(words.starts) + size * len(texts), np.uint64)
        padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
        counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
        return hash_ngrams(padded_hashes, size)[concat_ranges(starts, counts)], counts

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = (
            np.random.default_rng(0).integers(2**32, size=NUM_HASHES, dtype=np.uint32)
            | 1
        )
        band_count = NUM_HASHES // self.band_values
        for chunk in split_batches(batches, SIGNATURE_CHUNK_BYTES):
            shingles, counts = self.shingles(chunk["text"])
            shingles, has_words = shingles.astype(np.uint32) | 1, counts > 0
            starts = sizes_to_offsets(counts)[:-1][has_words]
            minhashes = np.zeros((len(chunk), NUM_HASHES), np.uint32)
            minhashes[has_words] = np.stack(
                [
                    np.minimum.reduceat(shingles * multiplier, starts)
                    for multiplier in multipliers
                ],
                axis=1,
            )
            bands = np.tile(np.arange(band_count, dtype=np.uint64), (len(chunk), 1))
            for row in range(self.band_values):
                bands = extend(
                    bands, minhashes[:, row * band_count : (row + 1) * band_count]
                )
            row_offsets = np.arange(len(chunk) + 1, dtype=np.int32)
            bands = pa.ListArray.from_arrays(
                row_offsets * band_count, bands.view(np.int64).ravel()
            )
            signatures = to_binary_column(
                (minhashes >> 1).astype(np.uint16).ravel(), row_offsets * NUM_HASHES
            )
            yield pa.record_batch(
                {"worded": has_words, "data": signatures, "bands": bands}
            )

    def add_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingles, counts = self.shingles(chunk["text"])
            sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
            data = [
                signature + doc_shingles[run_starts(doc_shingles)].tobytes()
                for signature, doc_shingles in zip(
                    chunk["data"].to_pylist(), sorted_shingles
                )
            ]
            yield pa.record_batch({"data": pa.array(data, pa.binary())})

    def survivors(self, tile: pa.RecordBatch, pairs: Pairs) -> Pairs:
        """Return the candidate pairs that pass every step of signature-based pruning."""
        values, offsets = from_binary_column(tile["data"], np.uint16)
        hashes_by_step = values[
            offsets[:-1, None]
            + np.arange(NUM_HASHES).reshape(VERIFICATION_STEPS, 1, STEP_VALUES)
        ]
        remaining_pairs = []
        for start in range(0, len(pairs[0]), PAIRS_PER_CHUNK):
            left, right = (side[start : start + PAIRS_PER_CHUNK] for side in pairs)
            matches = np.zeros(len(left), np.int16)
            for hashes, min_matches in zip(hashes_by_step, self.least_matches):
                is_equal = hashes.take(left, axis=0) == hashes.take(right, axis=0)
                matches += np.bitwise_count(np.packbits(is_equal).view(np.uint32))
                passing = np.flatnonzero(matches >= min_matches)
                left = left[passing]
                right = right[passing]
                matches = matches[passing]
            remaining_pairs.append((left, right))
        return tuple(np.concatenate(side) for side in zip(*remaining_pairs))

    def verified(self, tile: pa.RecordBatch, pairs: Pairs) -> Pairs:
        """Prune the pairs, then return those whose exact Jaccard similarity meets the threshold."""
        left, right = self.survivors(tile, pairs)
        if not len(left):
            return left, right
        values, offsets = from_binary_column(tile["data"], np.uint64)
        starts = offsets[:-1] + _SIGNATURE_BYTES // 8
        is_candidate = (
            np.bincount(np.concatenate([left, right]), minlength=len(tile)) > 0
        )
        sizes = (offsets[1:] - starts) * is_candidate
        overlap = _count_shared_shingles(values[concat_ranges(starts, sizes)], sizes)[
            left, right
        ]
        is_match = overlap / (sizes[left] + sizes[right] - overlap) >= self.threshold
        return left[is_match], right[is_match]

    def plausible(self, signature: bytes, pivot: bytes) -> bool:
        is_equal = np.frombuffer(signature, np.uint16) == np.frombuffer(
            pivot, np.uint16
        )
        return np.count_nonzero(is_equal) >= self.least_matches[-1]

    def within_half(self, data: bytes, pivot: bytes) -> bool:
        """Check whether the Jaccard distance (a metric) is under half the maximum link distance."""
        left, right = (
            np.frombuffer(side[_SIGNATURE_BYTES:], np.uint64) for side in (data, pivot)
        )
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (len(left) + len(right) - overlap) >= min(
            (1 + self.threshold) / 2 + 1e-9, 1
        )


def find_jaccard_clusters(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows into ``(doc_id, class_id, n_links, kept, n_rows)`` per id.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``n_links`` counts directly linked documents, ``class_id`` is the lowest id in
    the connected component, and ``kept`` flags that document. Shingles are compared by 64-bit
    hash, so barring collisions, no pair below the threshold is linked. The false negative rate is
    a few times ``tolerance`` at the threshold and much lower for more similar pairs.

    Text is split on ASCII whitespace without normalisation. A text shorter than a shingle yields
    one shingle, and null or blank text is never linked. Rows with a null id are dropped. The
    ``n_rows`` rows sharing an id are treated as one document, using the text with the lowest
    SHA-256. Other columns are ignored.
    """
    matcher = Matcher.of(shingle_words, threshold, tolerance)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    signatures = with_computed_columns(
        texts,
        matcher.sign,
        "worded boolean, data binary, bands array<bigint>",
        text=F.col("text"),
    )
    digest = F.when(F.col("worded"), _text_digest()).alias("digest")
    sketches = materialize_to_parquet(
        signatures.select("id", digest, "data", "bands"), "signatures"
    )
    members, representatives = collapse_exact_duplicates(sketches)
    representatives = materialize_to_parquet(representatives, "distinct-texts")

    candidate_links = link_within_groups(
        _build_lsh_buckets(representatives),
        ["bucket"],
        representatives,
        matcher.survivors,
        matcher.plausible,
    )
    items = _find_candidate_components(texts, representatives, candidate_links, matcher)
    verified_links = link_within_groups(
        items, ["neighbourhood"], items, matcher.verified, matcher.within_half
    )
    return assign_clusters(members, verified_links).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (F.col("id") == F.col("class_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """Keep one unmodified row per cluster found by :func:`find_jaccard_clusters` with ``settings``.

    The row with the lowest id is kept, once even if the id repeats. All null-id rows are kept.
    """
    clusters = find_jaccard_clusters(documents, **settings)
    duplicate_ids, metrics = materialize_with_metrics(
        clusters.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "doc_id", "kept"
        ),
        ids=F.count("*"),
        repeated=F.count_if("kept"),
    )
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    result = rows.join(
        broadcast_if_small(duplicate_ids, metrics["ids"]), "doc_id", "left_anti"
    ).select("row")
    if metrics["repeated"]:
        repeated_ids = broadcast_if_small(
            duplicate_ids.filter("kept"), metrics["repeated"]
        )
        is_blank = ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
        canonical_row = F.min_by("row", F.struct(is_blank, _text_digest())).alias("row")
        deduplicated = (
            rows.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(canonical_row)
        )
        result = result.union(deduplicated.select("row"))
    return result.select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _build_lsh_buckets(representatives: DataFrame) -> DataFrame:
    """Return LSH buckets with multiple texts, deduplicating buckets with identical members."""
    bands = representatives.select("id", F.explode("bands").alias("band"))
    band_stats = with_group_totals(
        bands, "band", texts=F.count("*"), bucket=F.bit_xor(F.xxhash64("id"))
    )
    memberships = (
        band_stats.filter(F.col("texts") > 1).select("bucket", "id").distinct()
    )
    return materialize(memberships).withColumn("size", F.lit(_SIGNATURE_BYTES))


def _find_candidate_components(
    texts: DataFrame,
    representatives: DataFrame,
    candidate_links: DataFrame,
    matcher: Matcher,
) -> DataFrame:
    """Return the shingles and connected component of each text that has a candidate match."""
    roots = connected_components(candidate_links.select("id", "root")).toDF(
        "id", "neighbourhood"
    )
    memberships = roots.union(roots.select("neighbourhood", "neighbourhood").distinct())
    memberships, count = materialize_with_count(memberships)
    candidate_texts = (
        texts.join(broadcast_if_small(memberships, count), "id")
        .join(representatives.drop("bands"), "id")
        .filter(_text_digest() == F.col("digest"))
        .dropDuplicates(["id"])
    )
    items = with_computed_columns(
        candidate_texts,
        matcher.add_shingles,
        "data binary",
        text=F.col("text"),
        data=F.col("data"),
    )
    size = F.octet_length("data").alias("size")
    return materialize_to_parquet(
        items.select("id", "neighbourhood", "copies", "data", size), "shingles"
    )


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated shingle sets (diagonal not valid)."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlap = np.zeros((len(sizes), len(sizes)))
    for start, end in iter_runs(columns // SHINGLES_PER_CHUNK):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[doc_indices[start:end], columns[start:end] - columns[start]] = 1
        overlap += incidence @ incidence.T
    return overlap
