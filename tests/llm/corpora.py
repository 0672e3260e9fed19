"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  MiXed   Case ÉÀ ß İ ΟΔΟΣ  ",
    "no\u00a0break \u2003 wide\u3000space\u0085next \x1c\x00 nul",
    "日本語のテキスト 🙂🙃 e\u0301 \u0301x \u0558a",
    "it's they'll 'S 12345 3.14 a--b\n\n\nend \n",
    "a  <|endoftext|> b<|endoftext|><|startoftext|> <|endof",
    "x" * 30_000,
    "la " * 5_000,
]
# Text fragments that trigger tokenizer edge cases when concatenated.
FRAGMENTS = [*"aeist'0=-.,é \n\t\xa0\u3000", "  ", "the", "ing", "<|endoftext|>"]
# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id count rank row key keys size data digest score carried rejected repeats spans shard toxic "
    "kept serial term terms place start part length ids removed replaced n_rows title a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate synthetic words with frequencies skewed towards the low-numbered ones."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**6)}"
    return edited_words


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with an extra string column per conflicting name."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def run_sql_on_documents(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()


def find_connected_components(
    adjacency: dict[int, set[int]],
) -> dict[int, tuple[int, int]]:
    """Return each node's degree and component id (the lowest node id reachable from it)."""
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {node: (len(adjacency[node]), component_ids[node]) for node in adjacency}
