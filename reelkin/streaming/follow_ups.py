"""Attribute plays to the recommendation requests that preceded them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.utc import to_micros, time_slot_index
from reelkin.recommender.matrix import filter_timestamped_watches
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize
from reelkin.streaming.job import UpsertJob

_EVENTS_SCHEMA = (
    "user_id bigint, at bigint, request_id bigint, watch_id bigint, movie_id bigint"
)
_EVENT_COLUMNS = ["user_id", "at", "request_id", "watch_id", "movie_id"]
_SLOT_KEY = ["user_id", "slot"]
# The number of consecutive time slots whose events share a shard.
_SLOTS_PER_PERIOD = 1000


def union_events(requests_df: DataFrame, watches_df: DataFrame) -> DataFrame:
    """Union static or streaming requests and watches, with event time ``at`` in microseconds."""
    request_events_df = requests_df.select(
        "user_id", F.unix_micros("requested_at").alias("at"), "request_id"
    )
    watch_events_df = filter_timestamped_watches(watches_df).select(
        "user_id", F.unix_micros("watched_at").alias("at"), "watch_id", "movie_id"
    )
    return request_events_df.unionByName(watch_events_df, allowMissingColumns=True)


class FollowUps(UpsertJob):
    """Maintain one outcome per request in a :func:`union_events` stream, in any arrival order.

    Events are sharded by user and period, and each batch recomputes the requests in the affected
    time slots. A late event therefore costs one shard, however late it is.
    """

    table_name = "outcomes"
    schema = "request_id bigint, plays bigint, first_watched_at timestamp, first_movie_id bigint"
    key = shard_by = ("request_id",)

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, folder)
        self.horizon = horizon
        period_expr = f"at div {_SLOTS_PER_PERIOD * to_micros(horizon)}"
        self.events = KeyedTable(
            spark,
            f"{folder}/events",
            _EVENTS_SCHEMA,
            _EVENT_COLUMNS,
            ["user_id"],
            period_expr,
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def merge(self, batch_df: DataFrame, version: int) -> None:
        self.events.upsert(version, batch_df)
        history_df = self._events_around(batch_df)
        affected_slots_df = (
            self._requests(batch_df)
            .select(_SLOT_KEY)
            .union(self._watches(batch_df).select(_SLOT_KEY))
        )
        requests_df = materialize(
            self._requests(history_df).join(affected_slots_df.distinct(), _SLOT_KEY)
        )
        watches_df = self._watches(history_df).join(
            requests_df.select(_SLOT_KEY).distinct(), _SLOT_KEY
        )
        anonymous_df = batch_df.filter(F.isnull("user_id")).select(
            "request_id", F.lit(0).alias("plays")
        )
        outcomes_df = self._outcomes(requests_df, watches_df)
        self.table.upsert(
            version, outcomes_df.unionByName(anonymous_df, allowMissingColumns=True)
        )

    def _events_around(self, batch_df: DataFrame) -> DataFrame:
        """Read stored events from the shards within two horizons of the batch's events."""
        event_time = F.col("at")
        margin = 2 * to_micros(self.horizon)
        bounds_df = batch_df.select(
            "user_id",
            F.explode(F.array(event_time - margin, event_time + margin)).alias("at"),
        )
        return self.events.read_around(bounds_df)

    def _requests(self, events_df: DataFrame) -> DataFrame:
        slot = time_slot_index(F.col("at"), self.horizon)
        return events_df.filter(F.isnotnull("request_id")).select(
            "user_id", slot.alias("slot"), "at", "request_id"
        )

    def _watches(self, events_df: DataFrame) -> DataFrame:
        """Assign each watch to its own and the previous slot; either may hold matching requests."""
        slot = time_slot_index(F.col("at"), self.horizon)
        slots = F.explode(F.array(slot - 1, slot)).alias("slot")
        return events_df.filter(F.isnotnull("watch_id")).select(
            "user_id", slots, "at", "watch_id", "movie_id"
        )

    def _outcomes(self, requests_df: DataFrame, watches_df: DataFrame) -> DataFrame:
        """Compute outcomes with a reverse-time sweep per user and slot, avoiding a range join.

        A play increments the running count at its event time and decrements it one horizon
        earlier, or at the preceding duplicate of that play if that is closer. Equal timestamps are
        pre-aggregated, so a sweep is bounded by the time range, however active the user is.
        """
        event_time = F.col("at")
        duplicate_window = Window.partitionBy(*_SLOT_KEY, "watch_id").orderBy("at")
        lower_bound = F.greatest(
            event_time - to_micros(self.horizon) - 1, F.lag("at").over(duplicate_window)
        )

        def make_boundary(time: Column, delta: int) -> Column:
            return F.struct(time.alias("time"), F.lit(delta).alias("change"))

        boundaries_df = (
            watches_df.withColumn("leaves", lower_bound)
            .select(
                "*",
                F.inline(
                    F.array(
                        make_boundary(event_time, 1), make_boundary(F.col("leaves"), -1)
                    )
                ),
            )
            .withColumn(
                "watch", F.when(F.col("change") == 1, F.struct("at", "movie_id"))
            )
            .select(*_SLOT_KEY, "time", "change", "watch")
        )
        requests_df = requests_df.withColumnRenamed("at", "time")
        reverse_time_window = Window.partitionBy(_SLOT_KEY).orderBy(F.desc("time"))
        running_totals_df = (
            boundaries_df.unionByName(
                requests_df.drop("request_id"), allowMissingColumns=True
            )
            .groupBy(*_SLOT_KEY, "time")
            .agg(
                F.zeroifnull(F.sum("change")).alias("change"),
                F.min("watch").alias("watch"),
            )
            .withColumn("plays", F.sum("change").over(reverse_time_window))
            .withColumn(
                "first",
                F.when(F.col("plays") > 0, F.min("watch").over(reverse_time_window)),
            )
        )
        return requests_df.join(running_totals_df, [*_SLOT_KEY, "time"]).select(
            "request_id",
            "plays",
            F.timestamp_micros("first.at").alias("first_watched_at"),
            F.col("first.movie_id").alias("first_movie_id"),
        )
