"""Schemas and reader for the movie service's input tables."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions import ml_vectors
from reelkin.sources.parquet import read_parquet

SCHEMAS = {
    "watches": (
        "watch_id bigint, user_id bigint, movie_id bigint, "
        "watched_at timestamp, received_at timestamp"
    ),
    "watch_lines": "line_id bigint, file_name string, line string",
    "rec_requests": "request_id bigint, user_id bigint, max_count int, requested_at timestamp",
    "new_baskets": "basket_id bigint, user_id bigint, movie_ids array<bigint>, sent_at timestamp",
    "basket_changes": (
        "change_id bigint, user_id bigint, movie_ids array<bigint>, changed_at timestamp"
    ),
    "user_vectors": f"user_id bigint, features {ml_vectors.VECTOR_SCHEMA}",
    "movies": "movie_id bigint, title string, synopsis string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
