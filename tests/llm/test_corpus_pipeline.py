import random
from collections import Counter

import pytest

import corpus_pipeline
from reelkin.llm import queries
from reelkin.session import session_options
from reelkin.sources.scratch import materialize_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)

# The key, insult and IP address are synthetic test data.
KEY = "key for tests"
INSULT = "zorbax"
ADDRESS = "192.0.2.33"


@pytest.fixture(scope="module", autouse=True)
def pseudonym_key(spark):
    with session_options(spark, {queries.PSEUDONYM_KEY_SETTING: KEY}):
        yield


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write labelled documents 0-199 (every fifth is toxic) plus unlabelled test cases, and return the path."""
    rng = random.Random(9)
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        generate_words(rng, 120) + [INSULT] * 6 * (doc_id % 5 == 0)
        for doc_id in range(201)
    ]
    for words in texts:
        rng.shuffle(words)
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        [*texts[3][:60], "own", "ending", ADDRESS],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    documents = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(200)]
    for name, table in dict(documents=documents, labels=labels).items():
        spark.createDataFrame(table, queries.SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return path


def run_stages(spark, docs_df, data_dir):
    results = []
    schema = docs_df.schema.simpleString()
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.simpleString() == schema
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    return results


def test_each_stage_changes_only_expected_rows(spark, folder):
    docs_df = with_conflicting_columns(queries.read_corpus(spark, folder))
    input_rows = docs_df.collect()
    non_toxic, deduplicated, trimmed, pseudonymised, packed = run_stages(
        spark, docs_df, folder
    )

    def changed_ids(before, after):
        return sorted(
            row.doc_id for row in (Counter(before) - Counter(after)).elements()
        )

    assert changed_ids(input_rows, non_toxic) == list(range(0, 201, 5))
    assert changed_ids(non_toxic, deduplicated) == [4, 201, 202]
    assert changed_ids(deduplicated, trimmed) == changed_ids(
        trimmed, pseudonymised
    ) == [203] and len(pseudonymised) == len(deduplicated)
    (before,), (after,) = (
        [row for row in rows if row.doc_id == 203] for rows in (trimmed, pseudonymised)
    )
    assert before.text == f"own ending {ADDRESS}" and after.text.startswith(
        "own ending "
    )
    assert ADDRESS not in after.text and before.n_chars == after.n_chars == len(
        after.text
    )
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in pseudonymised)
    assert Counter(corpus_pipeline.run(spark, folder).collect()) == Counter(packed)


def test_all_stages_handle_empty_input(spark, folder):
    assert (
        run_stages(spark, queries.read_corpus(spark, folder).limit(0), folder)
        == [[]] * 5
    )
