"""Predefined corpus queries that take ``(spark, data_dir)`` and process a full table.

Queries that can be expressed in plain SQL have an equivalent DuckDB query in an adjacent constant,
and the tests compare the two results.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import packing
from reelkin.llm.bloom_lm import BloomLanguageModel
from reelkin.llm.embedding_dedup import find_embedding_components
from reelkin.llm.frames import use_small_batches
from reelkin.llm.html_text import render_pages
from reelkin.llm.jaccard_join import find_jaccard_clusters
from reelkin.llm.pseudonyms import pseudonymise
from reelkin.llm.segments import resolve_tokenizer_path
from reelkin.llm.substring_dedup import remove_repeated_passages
from reelkin.llm.toxicity import REJECTION_SCORE, ToxicityModel
from reelkin.llm.trie_bpe import TrieBpe
from reelkin.sources.parquet import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Spark config for the pseudonym key. Its name contains "secret", so Spark redacts it from logs.
PSEUDONYM_KEY_SETTING = "spark.reelkin.pseudonym.secret"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema.

    Rows are wide, so this also sets a small session-wide Arrow batch size if none is configured.
    """
    use_small_batches(spark)
    return read_parquet(spark, f"{data_dir}/{table}.parquet", SCHEMAS[table])


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds`` deterministic folds."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonym key, or warn and fall back to a public, test-only default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set: anyone can undo these pseudonyms"
        )
    return (key or "public trial key").encode()


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one third."""
    labels_df = read_corpus(spark, data_dir, "labels")
    return ToxicityModel.train(documents, labels_df.filter(~held_out(3)))


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents with word-level BPE into pieces that fit a training sequence."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    return packing.tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the corpus and return each text's log10 probability and baseline score."""
    documents = read_corpus(spark, data_dir)
    model = BloomLanguageModel.train(documents.filter(~held_out(5)))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def rendered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page, preserving its rendered layout."""
    pages_df = render_pages(read_corpus(spark, data_dir, "pages"))
    return pages_df.select("page_id", "url", "title", "text")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the replacement spans."""
    documents = pseudonymise(read_corpus(spark, data_dir), get_pseudonym_key(spark))
    return documents.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at Jaccard >= 0.8 on five-word shingles."""
    return find_jaccard_clusters(read_corpus(spark, data_dir)).drop("n_rows")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ')
                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
       min(other) = doc_id AS kept
FROM reach GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity probability and whether it meets the rejection threshold."""
    documents = read_corpus(spark, data_dir)
    scored_df = train_toxicity_model(spark, documents, data_dir).score(documents)
    predicted = (F.col("score") >= REJECTION_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out(3),
        "score",
        predicted,
        "toxic_likelihood",
        "ordinary_likelihood",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text hash."""
    documents = remove_repeated_passages(read_corpus(spark, data_dir))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return documents.select("doc_id", "n_words", "n_removed", digest)


DEDUPLICATED_PASSAGES_SQL = r"""
WITH
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i : i + 49], ' ')
                   FOR i IN range(1, len(words) - 48)]) AS content
    FROM texts
),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 4096 tokens."""
    pieces_df = tokenize_documents(read_corpus(spark, data_dir))
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checksummed_df, SEQUENCE_TOKENS)


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's byte-level BPE token ids and their decoded text."""
    tokenizer = TrieBpe.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encoded_df = tokenizer.encode(read_corpus(spark, data_dir))
    ids_csv = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokenizer.decode(encoded_df, into="decoded").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and edge count at a cosine threshold of 0.9."""
    return find_embedding_components(read_corpus(spark, data_dir, "embeddings"))
