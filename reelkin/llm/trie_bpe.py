"""Byte-level BPE using a single depth-first traversal of a trie of distinct words.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. The full
encoding can therefore be recovered from the last token of each prefix, which in turn is derived
from the last tokens of shorter prefixes. Each trie node computes that token once, and all words
with that prefix reuse it.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from reelkin.llm.frames import with_computed_columns
from reelkin.llm.segments import SegmentEncoder, cache_per_worker, partition_plain_words
from reelkin.llm.words import (
    from_binary_column,
    split_batches,
    sizes_to_offsets,
    iter_runs,
)

# Approximate number of token ids to decode at a time.
DECODE_BATCH_TOKENS = 500_000

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Tokenizer options that would change the encoding and must be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_SYMBOL_TO_LATIN1 = {0x100 + index: byte for index, byte in enumerate(_OTHER_BYTES)}
# Sentinel key under which a terminal trie node stores its word.
_WORD = -1


class TrieBpe:
    """A byte-level BPE tokenizer built from a parsed ``tokenizers`` JSON file."""

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_tokens = {
            _symbols_to_bytes(symbol): token
            for symbol, token in vocabulary.items()
            if len(symbol) == 1
        }
        self.letters = [byte_tokens[bytes([byte])] for byte in range(256)]
        self.spellings = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for symbols, token in vocabulary.items():
            if symbols not in self.added:
                self.spellings[token] = _symbols_to_bytes(symbols)
        for content, token in self.added.items():
            self.spellings[token] = content.encode()

        # Indexed by token id: its merge rank, its right child, and {left token: merged token}.
        self.ranks = [-1] * len(self.spellings)
        self.rights = [-1] * len(self.spellings)
        self.joins: dict[int, dict[int, int]] = {}
        defined_tokens = set(self.letters)
        for rank, merge in enumerate(config["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[symbols] for symbols in (*pair, "".join(pair))
            )
            if token in defined_tokens or not defined_tokens >= {left, right}:
                raise ValueError(
                    "each token must come from one merge, after those of its parts"
                )
            defined_tokens.add(token)
            self.ranks[token], self.rights[token] = rank, right
            self.joins.setdefault(right, {})[left] = token

    @classmethod
    def from_file(cls, path: Path | str) -> "TrieBpe":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(
        self, documents: DataFrame, text_col: str = "text", into: str = "ids"
    ) -> DataFrame:
        """Encode each row's full text as token ids, adding or replacing the ``into`` column.

        The ids match those of the ``tokenizers`` library with ``add_special_tokens=False``. Special
        tokens that appear literally in the text are encoded as such. Null text produces no ids.
        Rows are encoded independently, so duplicate rows and all other columns pass through.
        """
        get_encoder = cache_per_worker(
            documents.sparkSession,
            lambda: SegmentEncoder(self.encode_segments, self.added),
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                ids, bounds = get_encoder().encode(chunk["text"])
                id_lists = pa.ListArray.from_arrays(
                    bounds.astype(np.int32), ids.view(np.int32)
                )
                yield pa.record_batch({into: id_lists})

        return with_computed_columns(
            documents, encode_batches, f"`{into}` array<int>", text=F.col(text_col)
        )

    def decode(
        self, encoded: DataFrame, ids_col: str = "ids", into: str = "text"
    ) -> DataFrame:
        """Decode each row's token ids to text, adding or replacing the ``into`` column.

        Special tokens are included in the text, null and unknown ids are skipped, and invalid UTF-8
        is replaced with U+FFFD. A null list decodes to an empty string. Other columns pass through.
        """
        token_bytes = pa.array([*self.spellings, b""], pa.large_binary())

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bounds = sizes_to_offsets(
                    batch["ids"].value_lengths().fill_null(0).to_numpy()
                )
                for start, end in iter_runs(bounds[:-1] // DECODE_BATCH_TOKENS):
                    tokens = batch["ids"][start:end].flatten().fill_null(-1).to_numpy()
                    tokens = np.minimum(tokens.astype(np.uint64), len(token_bytes) - 1)
                    data, offsets = from_binary_column(
                        token_bytes.take(tokens), np.uint8
                    )
                    row_buffers = np.split(
                        data, offsets[bounds[start + 1 : end] - bounds[start]]
                    )
                    texts = [
                        buffer.tobytes().decode(errors="replace")
                        for buffer in row_buffers
                    ]
                    yield pa.record_batch({into: pa.array(texts, pa.string())})

        return with_computed_columns(
            encoded, decode_batches, f"`{into}` string", ids=F.col(ids_col)
        )

    def encode_segments(self, segments: pa.Array) -> pa.Array:
        """Split segments into special tokens and words, then encode all the words in one pass."""
        plain_words, other_segments, indices = partition_plain_words(segments)
        words = list(map(str.encode, plain_words))
        pretokenized = list(self._divide(other_segments))
        special_encodings = {
            token: array("I", [token]).tobytes() for token in self.added.values()
        }
        encodings = (
            self.encode_words(
                set(words).union(*pretokenized) - special_encodings.keys()
            )
            | special_encodings
        )
        encoded = [encodings[word] for word in words]
        encoded += [
            b"".join([encodings[part] for part in parts]) for parts in pretokenized
        ]
        return pa.array(encoded, pa.binary()).take(indices)

    def _divide(self, segments: list[str]) -> Iterator[list[bytes | int]]:
        """Pre-tokenize each segment into an ordered list of words and special token ids."""
        split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        longest_first = sorted(self.added, key=len, reverse=True)
        split_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        for segment in segments:
            parts = []
            for text in split_special(segment):
                if text in self.added:
                    parts.append(self.added[text])
                else:
                    parts += [_symbols_to_bytes(word) for word, _ in split_words(text)]
            yield parts

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each word to its token ids, packed as raw bytes."""
        trie: dict = {}
        for word in sorted(words):
            node = trie
            for byte in word:
                if byte not in node:
                    node[byte] = {}
                node = node[byte]
            node[_WORD] = word

        # Indexed by depth on the current path: the prefix's last token, and the depth before it.
        last_tokens, backpointers = [-1], [0]
        encodings = {}
        stack = [(1, byte, child) for byte, child in trie.items()]
        while stack:
            depth, byte, node = stack.pop()
            del last_tokens[depth:], backpointers[depth:]
            self._advance(last_tokens, backpointers, self.letters[byte])
            for byte, child in node.items():
                if byte != _WORD:
                    stack.append((depth + 1, byte, child))
                    continue
                ids, end = [], depth
                while end:
                    ids.append(last_tokens[end])
                    end = backpointers[end]
                encodings[child] = array("I", ids[::-1]).tobytes()
        return encodings

    def _advance(
        self, last_tokens: list[int], backpointers: list[int], token: int
    ) -> None:
        """Extend the path by one byte token, merging it leftwards until no merge applies.

        Merges apply in rank order, so a token's successive left neighbours are the right
        descendants of the preceding prefix's last token, followed by that token itself. The token
        merges with the earliest of these whose merge ranks before the one that would consume it.
        """
        ranks = self.ranks
        right_children = self.rights
        merges = self.joins
        start = len(last_tokens) - 1
        while start and token in merges:
            merges_by_left, best_left = merges[token], None
            neighbour = last_tokens[start]
            parent_rank = len(ranks)
            while neighbour >= 0:
                if (
                    neighbour in merges_by_left
                    and ranks[merges_by_left[neighbour]] < parent_rank
                ):
                    best_left = neighbour
                neighbour, parent_rank = right_children[neighbour], ranks[neighbour]
            if best_left is None:
                break
            token = merges_by_left[best_left]
            start = start - len(self.spellings[best_left])
        last_tokens.append(token)
        backpointers.append(start)


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_TO_LATIN1).encode("latin-1")


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *[model.get(option) for option in _MODEL_OPTIONS],
        *[
            token[name]
            for token in config["added_tokens"]
            for name in _ADDED_TOKEN_OPTIONS
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
