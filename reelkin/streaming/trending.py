"""Rank movies by distinct viewers over sliding weekly windows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.utc import to_micros, time_slot_index
from reelkin.operators.ranking import top_k_per_group
from reelkin.recommender.matrix import filter_timestamped_watches
from reelkin.session import run_concurrently
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize
from reelkin.streaming.job import UpsertJob

_DAY = timedelta(days=1)
# The number of consecutive windows that share one row of state.
_WINDOWS_PER_SPAN = 32
_SPAN_KEY = ["movie_id", "span"]
_SEEN_SCHEMA = "movie_id bigint, span bigint, user_id bigint, windows bigint"
_COUNTS_SCHEMA = "movie_id bigint, span bigint, viewers array<bigint>"


class TrendingChart(UpsertJob):
    """Maintain the top ``k`` movies by distinct viewers in windows that start each UTC day.

    A bitmap per movie and user records the windows in which that user has been counted, so state
    does not multiply with window overlap. Counts only increase, so a window's new top ``k`` comes
    from its previous top ``k`` and the movies whose counts changed, even with late data.
    """

    table_name = "chart"
    schema = "window_start timestamp, movie_id bigint, viewers bigint, rank int"
    key = ("window_start", "movie_id")
    shard_by = ()
    period = f"unix_micros(window_start) div {to_micros(_WINDOWS_PER_SPAN * _DAY)}"

    def __init__(self, spark: SparkSession, folder: str, days: int = 7, k: int = 5):
        super().__init__(spark, folder)
        self.days = days
        self.k = k
        make_span_table = partial(KeyedTable, spark, period="span")
        self.seen = make_span_table(
            f"{folder}/seen", _SEEN_SCHEMA, [*_SPAN_KEY, "user_id"], ["user_id"]
        )
        self.counts = make_span_table(f"{folder}/counts", _COUNTS_SCHEMA, _SPAN_KEY)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        day = time_slot_index(F.unix_micros("watched_at"), _DAY)
        return (
            filter_timestamped_watches(batch_df)
            .withColumn("first_day", F.explode(F.sequence(day - self.days + 1, day)))
            .groupBy(
                "movie_id",
                F.floor(F.col("first_day") / _WINDOWS_PER_SPAN).alias("span"),
                "user_id",
            )
            .agg(
                F.expr(
                    f"bit_or(shiftleft(1L, int(pmod(first_day, {_WINDOWS_PER_SPAN})))) as arrived"
                )
            )
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        new_viewers_df = materialize(
            self.seen.look_up(batch_df, before=version)
            .withColumn("fresh", F.expr("arrived & ~zeroifnull(windows)"))
            .withColumn("windows", F.expr("arrived | zeroifnull(windows)"))
            .filter(F.col("fresh") != 0)
        )
        window_sums_sql = ", ".join(
            f"sum(bit_get(fresh, {bit}))" for bit in range(_WINDOWS_PER_SPAN)
        )
        deltas_df = new_viewers_df.groupBy(_SPAN_KEY).agg(
            F.expr(f"array({window_sums_sql}) as gains")
        )
        updated_viewers = F.expr(
            "transform(gains, (gain, offset) -> gain + zeroifnull(viewers[offset]))"
        )
        previous_counts_df = self.counts.look_up(deltas_df, before=version)
        counts_df = materialize(
            previous_counts_df.withColumn("viewers", updated_viewers)
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.upsert(version, new_viewers_df),
            lambda: self.counts.upsert(version, counts_df),
            lambda: self._revise_chart(counts_df, version),
        )

    def _revise_chart(self, counts_df: DataFrame, version: int) -> None:
        window_start = F.timestamp_micros(
            (F.col("span") * _WINDOWS_PER_SPAN + F.col("offset")) * to_micros(_DAY)
        )
        changed_counts_df = (
            counts_df.select("*", F.posexplode("gains").alias("offset", "gain"))
            .filter(F.col("gain") > 0)
            .select(
                window_start.alias("window_start"),
                "movie_id",
                F.get("viewers", "offset"),
            )
        )
        existing_df = self.table.read(
            before=version, matching=changed_counts_df.select("window_start").distinct()
        )
        candidates_df = existing_df.drop("rank").union(changed_counts_df)
        latest_df = candidates_df.groupBy(*self.key).agg(
            F.max("viewers").alias("viewers")
        )
        order_by = [F.desc("viewers"), F.col("movie_id")]
        self.table.replace(
            version,
            existing_df,
            top_k_per_group(latest_df, ["window_start"], order_by, self.k),
        )
