"""Incremental updates to the watch matrix, term frequencies and IDF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.functions.terms import smoothed_idf
from reelkin.recommender.features import term_frequencies
from reelkin.recommender.matrix import filter_valid_watches, watches_to_entries
from reelkin.session import run_concurrently
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize
from reelkin.streaming.job import UpsertJob


class MatrixUpkeep(UpsertJob):
    """Count distinct plays per user and movie in an at-least-once stream of watches."""

    table_name = "matrix"
    schema = "user_id bigint, movie_id bigint, plays bigint, last_watched_at timestamp"
    key = ("user_id", "movie_id")
    rereads_batch = False

    def changes(self, stream_df: DataFrame) -> DataFrame:
        watches_df = filter_valid_watches(stream_df)
        plays_df = watches_df.select(*self.key, "watch_id").dropDuplicates()
        # Timestamps bypass deduplication: a redelivered event may supply one that was missing.
        timestamps_df = watches_df.select(*self.key, "watched_at")
        return (
            plays_df.unionByName(timestamps_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                F.count("watch_id").alias("plays"),
                F.max("watched_at").alias("last_watched_at"),
            )
        )


class ModelRefresh(UpsertJob):
    """Upsert term frequencies and publish the matching IDF after every batch of watches.

    Document frequencies are carried forward and incremented for each new (user, bucket) pair, so
    the stored term frequencies are looked up but never re-aggregated.
    """

    table_name = "term_frequencies"
    schema = "user_id bigint, bucket int, tf bigint"
    key = ("user_id", "bucket")
    idf_schema = (
        "bucket int, total_tf bigint, doc_freq bigint, user_count bigint, idf double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feature_count: int = DEFAULT_FEATURE_COUNT,
    ):
        super().__init__(spark, folder)
        self.feature_count = feature_count
        self.idf = KeyedTable(spark, f"{folder}/idf", self.idf_schema, ["bucket"])

    def condense(self, batch_df: DataFrame) -> DataFrame:
        tf_df = term_frequencies(watches_to_entries(batch_df), self.feature_count)
        return tf_df.withColumnRenamed("tf", "added")

    def merge(self, batch_df: DataFrame, version: int) -> None:
        users_df = batch_df.select("user_id").distinct()
        existing_tf_df = materialize(self.table.read(before=version, matching=users_df))
        joined_df = batch_df.join(existing_tf_df, list(self.key), "left")
        updated_tf_df = joined_df.withColumn("tf", F.zeroifnull("tf") + F.col("added"))
        previous_idf_df = self.idf.read(before=version)
        _, new_user_count, previous_idf_row = run_concurrently(
            self.spark,
            lambda: self.table.upsert(version, updated_tf_df),
            users_df.join(existing_tf_df, "user_id", "left_anti").count,
            previous_idf_df.first,
        )
        user_count = new_user_count + (
            previous_idf_row.user_count if previous_idf_row else 0
        )
        deltas_df = joined_df.select("bucket", "added", F.isnull("tf").cast("long"))
        updated_idf_df = (
            previous_idf_df.select("bucket", "total_tf", "doc_freq")
            .union(deltas_df)
            .groupBy("bucket")
            .agg(
                F.sum("total_tf").alias("total_tf"), F.sum("doc_freq").alias("doc_freq")
            )
            .withColumn("user_count", F.lit(user_count))
            .withColumn("idf", smoothed_idf(user_count, F.col("doc_freq")))
        )
        self.idf.upsert(version, updated_idf_df)

    def result(self) -> DataFrame:
        return self.idf.read()
