"""Publish recommendation tables for downstream consumers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.ordering import score_key
from reelkin.recommender.matrix import CELL_KEY_COLUMNS
from reelkin.recommender.model import Model
from reelkin.recommender.scoring import DEFAULT_TOP_K, to_recommendations, score_users
from reelkin.sources import files
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.sources.scratch import materialize, materialize_with_metrics
from reelkin.sources.slots import Slots

RECOMMENDATIONS_SCHEMA = "user_id bigint, movie_id bigint, score double, rank int"
# Target batch size and bounds on the batch count. An interrupted run loses at most one batch.
USERS_PER_BATCH = 1_000_000
FEWEST_BATCHES, MOST_BATCHES = 2, 200


def publish_recommendations(
    model: Model, path: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Publish all users' recommendations, replacing previous output, and return the published table.

    Users are scored in batches, each with a completion marker. A retry with the same model and
    ``k`` skips completed batches. Readers see the previous table until all batches are complete,
    and no row is written twice.
    """
    spark = model.spark
    slots = Slots.of(model.spark, path)
    num_batches = min(
        max(math.ceil(model.matrix.user_count / USERS_PER_BATCH), FEWEST_BATCHES),
        MOST_BATCHES,
    )
    run_metadata = {"model": model.version, "k": k, "batches": num_batches}
    for batch_index in range(num_batches):
        batch_path = f"{slots.spare}/batch={batch_index}"
        marker_path = f"{batch_path}/_receipt.json"
        if (
            files.exists(spark, marker_path)
            and files.read_json(spark, marker_path) == run_metadata
        ):
            continue
        if batch_index == 0:
            slots.empty_spare()
        store_parquet(
            _score_batch(model, batch_index, num_batches, k),
            batch_path,
            RECOMMENDATIONS_SCHEMA,
        )
        files.create_json(spark, marker_path, run_metadata)
    slots.commit(run_metadata)
    return read_published_recommendations(spark, path)


def read_published_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table committed by :func:`publish_recommendations`."""
    return read_parquet(spark, Slots.of(spark, path).live, RECOMMENDATIONS_SCHEMA).drop(
        "batch"
    )


def _score_batch(model: Model, batch_index: int, num_batches: int, k: int) -> DataFrame:
    def filter_to_batch(df: DataFrame, id_col: str) -> DataFrame:
        return df.filter(F.pmod(F.hash(id_col), F.lit(num_batches)) == batch_index)

    user_vectors = model.user_vectors
    batch_vectors = user_vectors.with_rows(filter_to_batch(user_vectors.rows, "id"))
    return to_recommendations(
        score_users(
            model, batch_vectors, filter_to_batch(model.matrix.cells, "user_id")
        ).best(k)
    )


def open_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the serving table maintained by :func:`merge_recommendations`."""
    return KeyedTable(
        spark, path, RECOMMENDATIONS_SCHEMA, CELL_KEY_COLUMNS, shard_by=["user_id"]
    )


def merge_recommendations(table: KeyedTable, recommendations: DataFrame) -> DataFrame:
    """Insert, update and delete rows so the table exactly matches ``recommendations``.

    Returns ``(user_id, movie_id, old_rank, new_rank, status)`` for every old or new recommendation.
    """
    version = table.next_version()
    existing = table.read(before=version)
    incoming = materialize(recommendations)
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    status = (
        F.when(old_rank.isNull(), "added")
        .when(new_rank.isNull(), "dropped")
        .when(old_rank == new_rank, "kept")
        .otherwise("moved")
    )
    joined = existing.withColumnsRenamed(
        {"score": "old_score", "rank": "old_rank"}
    ).join(
        incoming.withColumnsRenamed({"score": "new_score", "rank": "new_rank"}),
        CELL_KEY_COLUMNS,
        "full",
    )
    is_changed = (F.col("status") != "kept") | (
        score_key("old_score") != score_key("new_score")
    )
    diff, metrics = materialize_with_metrics(
        joined.withColumn("status", status), changes=F.count_if(is_changed)
    )
    if metrics["changes"]:
        table.replace(version, existing, incoming)
    return diff.drop("old_score", "new_score")
