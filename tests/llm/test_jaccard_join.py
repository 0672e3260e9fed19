import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import queries
from reelkin.llm.jaccard_join import (
    Matcher,
    drop_near_duplicates,
    find_jaccard_clusters,
    similarity_posterior,
)
from tests.helpers import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    generate_words,
    run_sql_on_documents,
    split_words,
)


def brute_force_components(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    adjacency = {doc_id: set() for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (
            5 * len(shingles[left] & shingles[right])
            >= 4 * len(shingles[left] | shingles[right])
            > 0
        ):
            adjacency[left].add(right)
            adjacency[right].add(left)
    return find_connected_components(adjacency)


def make_edge_case_corpus():
    rng = random.Random(7)
    tight_cluster_base, loose_cluster_base, shared_passage = (
        generate_words(rng, size) for size in (300, 150, 60)
    )
    unique_words = [f"u{i}" for i in range(400)]
    texts = [
        apply_random_edits(rng, tight_cluster_base, rng.randrange(3)) for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, loose_cluster_base, rng.randrange(7)) for _ in range(50)
    ]
    texts += [generate_words(rng, 30) + shared_passage for _ in range(20)]
    # Add a chain of overlapping texts, a pair with Jaccard similarity exactly 0.8, and a pair just below it.
    texts += [unique_words[i : i + 100] for i in range(0, 100, 8)]
    texts += [
        unique_words[200:254],
        unique_words[200:244],
        unique_words[300:355],
        unique_words[300:344],
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["one two", "one\n two "]
    )
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_link_counts_and_clusters_match_brute_force(spark, any_limits):
    texts = make_edge_case_corpus()
    rows = find_jaccard_clusters(make_documents_df(spark, texts.items())).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id: (row.n_links, row.class_id) for row in rows
    } == brute_force_components(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**22 * (1 - grid) ** 10
    assert similarity_posterior(22, 32, 0.8) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), 1e-3
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    matcher, texts = Matcher.of(5, 0.8, 1e-5), []
    for group_id in range(500):
        words = [f"t{group_id}-{position}" for position in range(104)]
        texts += [" ".join(words[:size]) for size in (104, 84, 44)]
    signature_batch = pa.concat_batches(
        matcher.sign(iter([pa.record_batch({"text": texts})]))
    )
    full_text_indices = np.arange(0, len(texts), 3)
    assert (
        len(
            matcher.survivors(
                signature_batch, (full_text_indices, full_text_indices + 1)
            )[0]
        )
        == 500
    )
    assert (
        len(
            matcher.survivors(
                signature_batch, (full_text_indices, full_text_indices + 2)
            )[0]
        )
        == 0
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    words = generate_words(random.Random(1), 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-2])
    expected_rows = [
        (1, text),
        (4, None),
        (5, ""),
        (6, "short"),
        (None, text),
        (None, text),
    ]
    duplicate_rows = [
        (1, text),
        (2, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (6, None),
    ]
    result_df = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert sorted(result_df.collect(), key=str) == sorted(
        make_documents_df(spark, expected_rows).collect(), key=str
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_jaccard_clusters(make_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_signatures():
    with pytest.raises(ValueError, match="tolerance"):
        Matcher.of(5, 0.01, 1e-5)


def test_query_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.1"]
    expected = run_sql_on_documents(queries.NEAR_DUPLICATE_CLASSES_SQL, data_dir)
    assert_same_table(
        queries.near_duplicate_classes(spark, data_dir).toArrow(), expected
    )
