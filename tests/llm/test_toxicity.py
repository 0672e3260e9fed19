import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkin.llm import queries
from reelkin.llm.toxicity import ToxicityModel
from reelkin.llm.words import extend
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words

# Synthetic insults: inflections of one made-up word, and a bigram of two individually non-toxic words.
INSULTS = ["zorbaxes", "zorbaxing", "zorbaxy", "go boil"]


def make_labelled_texts(seed, count):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_words(rng, rng.randrange(40, 120), 300) + ["go", "boil"] * 2
        toxic = doc_id % 5 == 0
        words += [rng.choice(INSULTS)] * 4 * toxic
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), int(toxic)))
    return rows


def train(spark, rows, labels=None, **settings):
    labels = (
        [(doc_id, toxic) for doc_id, _, toxic in rows] if labels is None else labels
    )
    return ToxicityModel.train(
        make_documents_df(spark, [row[:2] for row in rows]),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        **settings,
    )


def collect_scores(spark, model, texts):
    scores_df = model.score(make_documents_df(spark, enumerate(texts)))
    return [row.score for row in sorted(scores_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, make_labelled_texts(1, 600))


def test_classifies_held_out_texts_by_unigrams_and_bigrams(spark, model):
    rows = make_labelled_texts(2, 300)
    scores = collect_scores(spark, model, [text for _, text, _ in rows])
    assert (
        np.mean([(score >= 0.7) == toxic for score, (_, _, toxic) in zip(scores, rows)])
        > 0.97
    )


def test_detects_unseen_word_forms_and_insults_at_end_of_long_text(spark, model):
    non_toxic_text = " ".join(generate_words(random.Random(3), 20_000, 300))
    texts = [
        "w1 w2 “ZORBAXLIKE” w3 w1 zorbaxish, w4",
        non_toxic_text + " zorbaxy" * 1500,
        non_toxic_text,
    ]
    unseen_form_score, toxic_suffix_score, non_toxic_score = collect_scores(
        spark, model, texts
    )
    assert (
        unseen_form_score > 0.7 and toxic_suffix_score > 0.7 and non_toxic_score < 0.3
    )


def test_next_token_probabilities_sum_to_one_for_both_classes(model):
    scorer, (shard,) = model.scorer, model.shards.table.collect()
    texts = pa.array([text for _, text, _ in make_labelled_texts(1, 600)] + ["unseen"])
    vocabulary = np.unique(scorer.keys(texts)[0][0])
    for context in scorer.keys(pa.array(["w1 go zorbaxy unseen"]))[0][0]:
        tokens = np.stack(
            [np.full_like(vocabulary, context), vocabulary], axis=1
        ).ravel()
        keys = [tokens, extend(np.roll(tokens, 1), tokens)]
        lookup_results = np.stack(
            [scorer.answer(shard.content, ngram_keys).T for ngram_keys in keys], axis=1
        )
        scores = scorer.scores(lookup_results, np.arange(len(tokens) + 1))
        for name in ("toxic_likelihood", "ordinary_likelihood"):
            assert np.exp(scores[name][1::2]).sum() == pytest.approx(1)


def test_duplicate_toxic_texts_do_not_bias_neutral_words(spark):
    toxic_text = "plum zorbaxy pear zorbaxes fig kiwi lime"
    duplicate_rows = [(1000 + i, toxic_text, 1) for i in range(200)]
    model = train(spark, make_labelled_texts(1, 300) + duplicate_rows)
    assert collect_scores(spark, model, ["kiwi fig pear plum lime"])[0] < 0.7


def test_scores_are_unaffected_by_sharding_or_edge_case_labels(
    spark, model, shrink_limits
):
    texts = [*EDGE_CASE_TEXTS, *[text for _, text, _ in make_labelled_texts(4, 20)]]
    expected = collect_scores(spark, model, texts)
    assert expected[0] == expected[1] and all(
        0 <= score < 0.7 for score in expected[:11]
    )
    shrink_limits()
    rows = make_labelled_texts(1, 600)
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows * 2]
    labels += [(0, 0), (1, None), (None, 1), (777, 1), (778, None)]
    sharded_model = train(
        spark, [*rows, *rows[:9], (None, "w1", 0), (778, "w2", 0)], labels
    )
    assert sharded_model.shards.count > 1
    assert collect_scores(spark, sharded_model, texts) == pytest.approx(
        expected, abs=1e-6
    )


def test_filter_keeps_non_toxic_rows_unchanged(spark, model):
    non_toxic_rows = [
        (1, "w1 w2"),
        (1, "w1 w2"),
        (2, "w3"),
        (None, "w1"),
        (3, None),
        (4, ""),
    ]
    toxic_rows = [(2, "zorbaxy zorbaxes"), (None, "zorbaxy zorbaxes")]
    result_df = model.keep_ordinary(
        make_documents_df(spark, non_toxic_rows + toxic_rows)
    )
    assert sorted(result_df.collect(), key=str) == sorted(
        make_documents_df(spark, non_toxic_rows).collect(), key=str
    )


def test_model_trained_on_capped_sample_separates_classes(spark):
    model = train(spark, make_labelled_texts(1, 600), max_examples=80)
    toxic_score, non_toxic_score = collect_scores(
        spark, model, ["w1 zorbaxy w2 zorbaxes", "w1 w5 w2 w9"]
    )
    assert toxic_score > 0.7 > non_toxic_score


@pytest.mark.parametrize("rows", [[], [(1, "calm words", 0)], [(1, None, 1)]])
def test_scores_default_to_half_when_a_class_is_missing(spark, rows):
    model = train(spark, rows)
    assert collect_scores(spark, model, ["anything", None]) == [0.5, 0.5]
    assert collect_scores(spark, model, []) == []


def test_query_has_high_precision_and_recall_on_held_out_documents(spark, data_dirs):
    scores_df = queries.toxicity_scores(spark, data_dirs["sf0.1"])
    labels_df = queries.read_corpus(spark, data_dirs["sf0.1"], "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    true_positives = F.sum(F.col("toxic") * F.col("predicted"))
    recall, precision = held_out_df.agg(
        true_positives / F.sum("toxic"), true_positives / F.sum("predicted")
    ).first()
    assert recall > 0.9 and precision > 0.9
