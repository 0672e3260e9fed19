import random

import pytest

from reelkin.llm import queries
from reelkin.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    run_sql_on_documents,
    split_words,
)


def brute_force_dedup(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id_by_ngram = {}
    rows_with_id = [row for row in rows if row[0] is not None]
    for doc_id, text in sorted(rows_with_id, key=lambda row: -row[0]):
        min_doc_id_by_ngram |= dict.fromkeys(extract_ngrams(text), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, ngram in enumerate(extract_ngrams(text) if doc_id is not None else []):
            if min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words, sorted(
            removed_positions
        )


def assert_matches_brute_force(spark, rows, window):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            split_words(row.text),
            [i for start, end in row.removed for i in range(start, end)],
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), window
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(brute_force_dedup(rows, window), key=str)


def test_shared_passages_and_edge_cases_match_brute_force(spark, any_limits):
    rng = random.Random(2)
    passages = [generate_words(rng, size) for size in (49, 50, 51, 70, 400)]
    texts = []
    for _ in range(80):
        words = generate_words(rng, rng.randrange(40))
        for passage in rng.sample(passages, 2):
            words += apply_random_edits(rng, passage, rng.randrange(2))
            words += generate_words(rng, rng.randrange(9))
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert_matches_brute_force(
        spark, [*rows, *rows[:5], (None, texts[0]), (rows[1][0], texts[2])], 50
    )


@pytest.mark.parametrize("window", [1, 12])
def test_two_word_vocabulary_matches_brute_force(spark, shrink_limits, window):
    shrink_limits()
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_preserves_whitespace_and_extra_columns(spark):
    texts = [
        "a b c",
        "é\n\na b c  y\tz\n",
        "x  a b c\n",
        "a b c\nw",
        "a  b c",
        None,
        "p p p p",
    ]
    rows = sorted(
        remove_repeated_passages(
            make_documents_df(spark, enumerate(texts)), window=3
        ).collect()
    )
    assert [row.text for row in rows] == [
        "a b c",
        "é\n\ny\tz\n",
        "x",
        "w",
        "",
        None,
        "p p p p",
    ]
    assert {(row.repeats, row.spans, row["a.b"]) for row in rows} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    expected = run_sql_on_documents(queries.DEDUPLICATED_PASSAGES_SQL, data_dir)
    assert_same_table(
        queries.deduplicated_passages(spark, data_dir).toArrow(), expected
    )
