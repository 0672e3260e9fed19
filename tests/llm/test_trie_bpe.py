import functools
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import queries, segments
from reelkin.llm.segments import SegmentEncoder, resolve_tokenizer_path
from reelkin.llm.trie_bpe import TrieBpe
from tests.llm.corpora import FRAGMENTS, EDGE_CASE_TEXTS, make_documents_df


@functools.cache
def tokenizers():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    return TrieBpe.from_file(path), Tokenizer.from_file(str(path))


def reference_token_ids(text):
    return tokenizers()[1].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text) for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_encode_matches_reference_tokenizer(texts):
    bpe, _ = tokenizers()
    assert_matches_reference_tokenizer(
        SegmentEncoder(bpe.encode_segments, bpe.added), texts
    )


def test_repeated_characters_merge_left_to_right_regardless_of_cache_state(monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_BYTES", 20_000)
    bpe, _ = tokenizers()
    encoder = SegmentEncoder(bpe.encode_segments, bpe.added)
    for pattern in [*"a0=-.*_ \né", "ab", "a"]:
        assert_matches_reference_tokenizer(
            encoder, [pattern * repeats for repeats in range(140)]
        )


def test_edge_case_rows_round_trip(spark):
    bpe, _ = tokenizers()
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    actual = bpe.decode(
        bpe.encode(make_documents_df(spark, rows)), into="again"
    ).collect()
    assert [row[:2] for row in actual] == rows and {row["a.b"] for row in actual} == {
        "extra"
    }
    for row in actual:
        assert (row.ids, row.again) == (reference_token_ids(row.text), row.text or "")


def test_decode_matches_reference_tokenizer(spark):
    bpe, reference = tokenizers()
    multibyte_ids = reference_token_ids("日本語 🙂")
    id_lists = [
        [],
        multibyte_ids[:-1],
        multibyte_ids[1:],
        multibyte_ids[::-1],
        [50256, 99_999, 13],
        list(range(50_257)),
    ]
    rows = [(ids,) for ids in [*id_lists, None, [13, None, -5]]]
    actual = bpe.decode(spark.createDataFrame(rows, "ids array<int>")).collect()
    expected = [reference.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in actual] == [*expected, "", "."]


def test_empty_input_returns_no_rows(spark):
    bpe, _ = tokenizers()
    assert bpe.decode(bpe.encode(make_documents_df(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TrieBpe.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_query_digests_match_reference_tokenizer(spark, data_dirs):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{data_dirs['sf0.01']}/documents.parquet").to_pylist():
        ids = reference_token_ids(row["text"])
        decoded = tokenizers()[1].decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert sorted(
        queries.bpe_round_trips(spark, data_dirs["sf0.01"]).collect()
    ) == sorted(expected)
