import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelkin.llm import bloom_lm, queries
from reelkin.llm.bloom_lm import BloomLanguageModel, LogFrequencyFilter
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, split_words

END_TOKEN = " end "


def tokenize(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END_TOKEN,
    ]


def generate_markov_text(rng, num_words):
    """Generate text from a Markov chain in which each word has three possible successors."""
    state, words = rng.randrange(60), []
    for _ in range(num_words):
        state = (state * 7 + rng.randrange(3)) % 60
        words.append(f"s{state}")
    return " ".join(words)


def exact_score(train_texts, text, order, prior):
    """Return the log10 probability of the text, using the model's formula with exact n-gram counts."""

    def extract_ngrams(tokens):
        padded = [*[" start "] * order, *tokens]
        return [
            [tuple(padded[end - size : end]) for size in range(1, order + 1)]
            for end in range(order + 1, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for doc in train_texts
        for ngrams in extract_ngrams(tokenize(doc))
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    counts[(" start ",)] = len(train_texts)
    score = 0
    for unigram, *higher_order_ngrams in extract_ngrams(tokenize(text)):
        probability = (counts[unigram] + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for ngram in higher_order_ngrams:
            context_count = counts[ngram[:-1]]
            weight = prior * math.sqrt(max(context_count, 1))
            probability = (min(counts[ngram], context_count) + weight * probability) / (
                context_count + weight
            )
        score += math.log10(probability)
    return score


def assert_exact_baseline(rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        tokens = tokenize(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(map(counts.__contains__, tokens)),
        )
        expected_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(expected_score, rel=1e-9)
        assert -math.inf < row.score <= 0
    return counts.total()


def test_filter_has_bounded_quantization_error_and_few_false_positives():
    rng = np.random.default_rng(1)
    bloom = LogFrequencyFilter(1.5)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.6, len(keys))
    blocks = bloom.build(keys, counts)
    ratios = bloom.read(blocks, keys) / counts
    assert ratios.min() >= 1.5**-0.5
    assert (ratios > 1.5**0.5).mean() < 0.015
    assert (bloom.read(blocks, absent_keys) > 0).mean() < 0.015


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_are_close_to_those_from_exact_counts(spark, order):
    rng = random.Random(order)
    train_texts, test_texts = (
        [generate_markov_text(rng, 80) for _ in range(size)] for size in (200, 10)
    )
    model = BloomLanguageModel.train(
        make_documents_df(spark, enumerate(train_texts)), order, prior=2.0
    )
    for row in model.score(make_documents_df(spark, enumerate(test_texts))).collect():
        expected = exact_score(train_texts, test_texts[row.doc_id], order, 2.0)
        assert row.score / row.n_tokens == pytest.approx(
            expected / row.n_tokens, abs=0.05
        )


def test_held_out_text_scores_higher_than_baseline_and_shuffled_text(spark):
    rng = random.Random(4)
    train_texts = [generate_markov_text(rng, 200) for _ in range(300)]
    words = generate_markov_text(rng, 300).split()
    rows = enumerate([" ".join(words), " ".join(rng.sample(words, len(words)))])
    model = BloomLanguageModel.train(make_documents_df(spark, enumerate(train_texts)))
    original, shuffled = sorted(model.score(make_documents_df(spark, rows)).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.7 * original.base_score
        and 3 * original.perplexity < shuffled.perplexity
    )


def test_broadcast_and_shuffle_scores_match_on_edge_cases(
    spark, monkeypatch, shrink_limits
):
    monkeypatch.setattr(bloom_lm, "SHARD_TEXT_BYTES", 500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one ONE"),
        (99, "ab" * 4 + "ba" * 4),
    ]
    test_df = make_documents_df(
        spark, [*rows, (100, "never seen"), (101, "ba" * 4 + "ab" * 4)]
    )

    def train_and_score():
        model = BloomLanguageModel.train(make_documents_df(spark, rows), order=3)
        return sorted(model.score(test_df).collect(), key=str)

    broadcast_scores = train_and_score()
    assert len(broadcast_scores) == len(rows) + 2
    texts = dict(test_df.select("doc_id", "text").collect())
    assert_exact_baseline(broadcast_scores, texts, [text for _, text in rows])
    shrink_limits()
    assert train_and_score() == broadcast_scores


def test_empty_tables(spark, any_limits):
    model = BloomLanguageModel.train(make_documents_df(spark, []))
    assert (
        model.train_tokens == 0
        and model.score(make_documents_df(spark, [])).collect() == []
    )
    (row,) = model.score(make_documents_df(spark, [(1, "any words")])).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 1.0)


def test_query_trains_on_four_folds_and_scores_all_documents(spark, data_dirs):
    table = pq.read_table(f"{data_dirs['sf0.1']}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    rows = queries.language_model_scores(spark, data_dirs["sf0.1"]).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    total_tokens = assert_exact_baseline(
        rows, texts, [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    assert {row.train_tokens for row in rows} == {total_tokens}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
