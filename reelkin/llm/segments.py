"""Cache tokenization so that each distinct text segment is encoded once per worker.

Texts are split into segments before a word's leading whitespace, and between a letter and a period
or comma. Tokenizers that split words from whitespace and punctuation never merge across these
boundaries, so a text's token ids are the concatenation of its segments' ids.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from reelkin.llm.words import WHITE_SPACE, to_binary_column, from_binary_column

# Size limit for each worker's cache of segments and token ids. The cache is cleared when exceeded.
REMEMBERED_BYTES = 48_000_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_LETTERS = [code for code in range(128) if chr(code).isalpha()]
# An optional space followed by Latin or Cyrillic letters, which always forms a single word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def partition_plain_words(
    segments: pa.Array,
) -> tuple[list[str], list[str], np.ndarray]:
    """Return the plain words, the other segments, and the indices that restore the input order."""
    is_plain_word = pc.match_substring_regex(segments, _PLAIN_WORD)
    words, other_segments = (
        segments.filter(mask).to_numpy(zero_copy_only=False).tolist()
        for mask in (is_plain_word, pc.invert(is_plain_word))
    )
    return (
        words,
        other_segments,
        pc.rank(is_plain_word, "descending", tiebreaker="first").to_numpy() - 1,
    )


class SegmentEncoder:
    """Caching text encoder. ``encode_uncached`` returns each segment's ids as raw uint32 bytes."""

    def __init__(
        self,
        encode_uncached: Callable[[pa.Array], pa.Array],
        added_tokens: Iterable[str],
    ):
        self._encode_new = encode_uncached
        self._segments = self._ids = pa.array([], pa.binary())
        # Lookup table indexed by two adjacent bytes: True if the text is split between them.
        self._cuts = np.outer(WHITE_SPACE, ~WHITE_SPACE)
        self._cuts[:, _WIDE_SPACE_LEADS] = False
        self._cuts[np.ix_(_LETTERS, list(b".,"))] = True
        for token in map(str.encode, added_tokens):
            if token.split() != [token]:
                raise ValueError(f"the added token {token!r} holds white space")
            self._cuts[:, token[0]] = False
            self._cuts[list(token[:-1]), list(token[1:])] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Null texts have no tokens."""
        data, text_offsets = from_binary_column(texts.fill_null(""), np.uint8)
        split_idx = np.flatnonzero(
            self._cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        split_idx = split_idx[~is_boundary[split_idx + 1]]
        # Keep leading whitespace in the same segment as the word that follows it.
        is_boundary[split_idx + ~WHITE_SPACE[data[split_idx]]] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_column(data, segment_offsets).dictionary_encode()
        cache_idx = self._remember(segments.dictionary)[segments.indices.to_numpy()]
        ids, token_offsets = from_binary_column(self._ids.take(cache_idx), np.uint32)
        return ids, token_offsets[np.searchsorted(segment_offsets, text_offsets)]

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        if self._segments.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._segments = self._ids = pa.array([], pa.binary())
        input_idx = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_idx = np.full(len(segments), -1)
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx[input_idx[hits]] = hits
        if len(misses := segments.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._segments) + np.arange(len(misses))
            ids = pa.concat_arrays(
                [self._ids, self._encode_new(misses.cast(pa.string()))]
            )
            self._segments, self._ids = pa.concat_arrays([self._segments, misses]), ids
        return cache_idx


def cache_per_worker(
    spark: SparkSession, build: Callable[[], SegmentEncoder]
) -> Callable[[], SegmentEncoder]:
    """Return a getter that shares one encoder across a job's tasks in each worker process."""
    # Each worker deserializes its own copy of a broadcast and retains it while its tasks use it.
    encoder_cache = spark.sparkContext.broadcast([])

    def get_encoder() -> SegmentEncoder:
        if not encoder_cache.value:
            encoder_cache.value.append(build())
        return encoder_cache.value[0]

    return get_encoder
