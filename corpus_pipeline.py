"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables.
Every stage except the last preserves the input columns and keeps ``n_chars`` consistent with the
text. These stages pass through null or empty text, null ids and extra columns, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import packing, queries
from reelkin.llm.jaccard_join import drop_near_duplicates
from reelkin.llm.pseudonyms import pseudonymise
from reelkin.llm.substring_dedup import remove_repeated_passages
from reelkin.sources.scratch import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on labelled documents and drop flagged rows, including duplicates."""
    return queries.train_toxicity_model(spark, docs, sf_dir).keep_ordinary(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a lower-id document. No rows are dropped."""
    return _restore_row_with_text(remove_repeated_passages(_nest_source_row(docs)))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms. No rows are dropped."""
    return _restore_row_with_text(
        pseudonymise(_nest_source_row(docs), queries.get_pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and pack the chunks, with their ids, into training sequences."""
    return packing.pack(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory."""
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the source row to avoid collisions with operator columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _restore_row_with_text(rewritten: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in rewritten.schema["row"].dataType.names:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        length = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    return rewritten.select(row.alias("row")).select("row.*")
