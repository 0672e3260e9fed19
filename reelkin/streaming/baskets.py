"""Streaming jobs that build baskets from viewing sessions and each user's most recent movies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.utc import to_micros, time_slot_index
from reelkin.operators.ranking import top_k_per_group
from reelkin.recommender.matrix import filter_timestamped_watches
from reelkin.sources.scratch import materialize
from reelkin.streaming.job import UpsertJob


class SessionBaskets(UpsertJob):
    """Sessionize watch events. A late row may extend a session or merge two sessions.

    Spark's session windows need a watermark and would drop late rows, so sessions are merged in
    the table instead. A user's rows within a time slot of length ``gap`` always share a session
    and are pre-aggregated, so the per-user sort is bounded by the number of slots, not of rows.
    """

    table_name = "sessions"
    schema = (
        "user_id bigint, session_start timestamp, session_end timestamp, "
        "watch_count bigint, movie_ids array<bigint>"
    )
    key = ("user_id", "session_start")

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=2)
    ):
        super().__init__(spark, folder)
        self.gap = gap

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return (
            filter_timestamped_watches(batch_df)
            .groupBy(
                "user_id",
                time_slot_index(F.unix_micros("watched_at"), self.gap).alias("slot"),
            )
            .agg(
                F.min("watched_at").alias("session_start"),
                F.max("watched_at").alias("session_end"),
                F.count("*").alias("watch_count"),
                F.collect_set("movie_id").alias("movie_ids"),
            )
            .drop("slot")
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        earliest_starts_df = batch_df.groupBy("user_id").agg(
            F.min("session_start").alias("earliest")
        )
        existing_df = materialize(
            self.table.read(
                before=version, matching=earliest_starts_df.select("user_id")
            )
            .join(earliest_starts_df, "user_id")
            .filter(
                F.unix_micros("earliest") - F.unix_micros("session_end")
                <= to_micros(self.gap)
            )
            .drop("earliest")
        )
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("session_start") - F.unix_micros(previous_end)
        sessions_df = (
            existing_df.unionByName(batch_df)
            .withColumn("opens", idle_micros > to_micros(self.gap))
            .withColumn("session", F.count_if("opens").over(user_window))
            .select("*", F.posexplode("movie_ids").alias("position", "movie_id"))
            .groupBy("user_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum(F.when(F.col("position") == 0, F.col("watch_count"))).alias(
                    "watch_count"
                ),
                F.sort_array(F.collect_set("movie_id")).alias("movie_ids"),
            )
        )
        self.table.replace(version, existing_df, sessions_df)


class RecentBaskets(UpsertJob):
    """Maintain each user's ``size`` most recently watched distinct movies.

    An evicted movie can only re-enter a basket through a newer watch, so no other state is needed.
    """

    table_name = "baskets"
    schema = "user_id bigint, movie_id bigint, last_watched_at timestamp, recency int"
    key = ("user_id", "movie_id")

    def __init__(self, spark: SparkSession, folder: str, size: int = 20):
        super().__init__(spark, folder)
        self.size = size

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return self._newest(
            filter_timestamped_watches(batch_df).withColumnRenamed(
                "watched_at", "last_watched_at"
            )
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        users_df = batch_df.filter(F.col("recency") == 1).select("user_id")
        existing_df = materialize(self.table.read(before=version, matching=users_df))
        self.table.replace(
            version, existing_df, self._newest(existing_df.unionByName(batch_df))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*self.key).agg(
            F.max("last_watched_at").alias("last_watched_at")
        )
        order_by = [F.desc("last_watched_at"), F.col("movie_id")]
        return top_k_per_group(latest_df, ["user_id"], order_by, self.size, "recency")
