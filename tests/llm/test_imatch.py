import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelkin.llm.imatch import Lexicon, fingerprint_similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
)

TEXTS = [generate_words(random.Random(seed), 300, 5000) for seed in range(200)]
DOC_FREQUENCIES = Counter(word for words in TEXTS for word in set(words))
MID_IDF_WORDS = {
    word
    for word, count in DOC_FREQUENCIES.items()
    if 1.5 <= math.log(len(TEXTS) / count) <= 4.5
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(
        make_documents_df(spark, enumerate(map(" ".join, TEXTS))), 1.5, 4.5
    )


def compute_similarities(spark, lexicon, pairs):
    texts = [" ".join(words) for pair in pairs for words in pair]
    rows = sorted(
        lexicon.fingerprint(make_documents_df(spark, enumerate(texts))).collect()
    )
    fingerprint_pairs = [
        (left.fingerprint, right.fingerprint)
        for left, right in zip(rows[0::2], rows[1::2])
    ]
    pairs_df = spark.createDataFrame(fingerprint_pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_fingerprints_match_iff_mid_idf_terms_match(spark, lexicon, any_limits):
    words = TEXTS[0]
    mid_idf_word = next(word for word in words if word in MID_IDF_WORDS)
    variants = [
        words,
        words[::-1] * 2,
        [f"{word.upper()}," for word in words],
        [word for word in words if word in MID_IDF_WORDS] + ["unheard"],
        [word for word in words if word != mid_idf_word],
        *TEXTS[1:6],
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, variants)))
    rows = sorted(lexicon.fingerprint(docs_df).collect())
    terms = [
        MID_IDF_WORDS & {word.lower().strip(",") for word in variant}
        for variant in variants
    ]
    assert lexicon.size == len(MID_IDF_WORDS) and [row.n_terms for row in rows] == list(
        map(len, terms)
    )
    for left, right in combinations(rows, 2):
        assert (left.fingerprint == right.fingerprint) == (
            terms[left.doc_id] == terms[right.doc_id]
        )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    prefix_lengths = [300, 290, 150, 0]
    pairs = [
        (TEXTS[n], TEXTS[n][:k] + TEXTS[n + 50][k:])
        for k in prefix_lengths
        for n in range(50)
    ]
    similarities = compute_similarities(spark, lexicon, pairs)
    identical, near_duplicate, half_overlap, unrelated = (
        sum(similarities[i : i + 50]) / 50 for i in range(0, 200, 50)
    )
    assert identical == 1 and near_duplicate > 0.5 > half_overlap > 4 * unrelated


@pytest.mark.parametrize("copies", [100, 1800], ids=["a third", "nine tenths"])
def test_near_duplicates_are_similar_regardless_of_duplicate_rate(spark, copies):
    rng = random.Random(-1000)
    original = generate_words(rng, 300, 5000)
    variants = [apply_random_edits(rng, original, 3) for _ in range(copies)]
    lexicon = Lexicon.fit(
        make_documents_df(spark, enumerate(map(" ".join, TEXTS + variants)))
    )
    half_overlap_texts = [original[:150] + words[150:] for words in TEXTS[:20]]
    without_stopwords = [
        [word for word in words if DOC_FREQUENCIES[word] < 100]
        for words in variants[:20]
    ]
    candidates = variants[20:40] + half_overlap_texts + TEXTS[:20] + without_stopwords
    similarities = compute_similarities(
        spark, lexicon, zip(variants[:20] * 4, candidates)
    )
    near_duplicate, half_overlap, unrelated, same_terms = (
        sum(similarities[i : i + 20]) / 20 for i in range(0, 80, 20)
    )
    assert near_duplicate > 0.5 > half_overlap > 4 * unrelated and same_terms == 1


def test_similarity_is_high_when_corpus_has_only_near_duplicates(spark):
    variants = [
        apply_random_edits(random.Random(seed), TEXTS[0], 3) for seed in range(40)
    ]
    lexicon = Lexicon.fit(make_documents_df(spark, enumerate(map(" ".join, variants))))
    assert (
        sum(compute_similarities(spark, lexicon, zip(variants[:20], variants[20:])))
        / 20
        > 0.5
    )


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, lexicon):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    results = lexicon.fingerprint(
        make_documents_df(spark, rows), ["doc_id", "terms"]
    ).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in results}
    assert len(results) == len(EDGE_CASE_TEXTS) + 1 and {
        row.terms for row in results
    } == {"extra"}
    assert fingerprints[0] == fingerprints[1] and fingerprints[3] == fingerprints[None]
    assert len(set(fingerprints.values())) == len(EDGE_CASE_TEXTS) - 1


def test_long_text_is_not_truncated(spark, lexicon):
    filler = ["w1"] * 100_000
    assert compute_similarities(spark, lexicon, [(filler + TEXTS[0], TEXTS[0])]) == [1]


def test_fingerprint_handles_empty_input_and_uses_no_python_udfs(spark):
    empty_df = make_documents_df(spark, [])
    fingerprints_df = Lexicon.fit(empty_df).fingerprint(empty_df)
    assert fingerprints_df.collect() == []
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().optimizedPlan().toString()
    )
