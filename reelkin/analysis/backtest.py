"""Backtest recommendations by replaying historical requests against monthly retrained models."""

from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_shard
from reelkin.functions.utc import to_micros, utc_month_start, time_slot_index
from reelkin.recommender.matrix import (
    CELL_KEY_COLUMNS,
    WatchedMatrix,
    filter_valid_watches,
    filter_timestamped_watches,
)
from reelkin.recommender.model import Model
from reelkin.recommender.scoring import (
    DEFAULT_TOP_K,
    REQUEST_SALT_BUCKETS,
    recommend_users,
)
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize

# Maximum number of monthly models to train concurrently.
MAX_CONCURRENT_MODELS = 4


def backtest(
    watches: DataFrame,
    requests: DataFrame,
    k: int = DEFAULT_TOP_K,
    horizon: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Return ``(request_id, user_id, movie_id, score, rank, played)`` for known users' requests.

    Each request is scored by a model trained on all watches received before its UTC month.
    ``played`` is true if the user watched the movie in ``[requested_at, requested_at + horizon]``.
    """
    request_micros = F.unix_micros("requested_at")
    salted_requests = requests.filter(F.col("user_id").isNotNull()).select(
        "request_id",
        "user_id",
        request_micros.alias("at"),
        utc_month_start("requested_at").alias("month"),
        time_slot_index(request_micros, horizon).alias("slot"),
        hash_shard("request_id", REQUEST_SALT_BUCKETS).alias("salt"),
    )
    # Replicate recommendations per salt to avoid join skew, as one user may make most requests.
    request_keys = materialize(salted_requests.drop("request_id", "at").distinct())
    recs = _build_monthly_recommendations(watches, request_keys, k)
    salted_recs = request_keys.join(recs, ["user_id", "month"]).join(
        _aggregate_plays_by_slot(watches, recs, horizon),
        [*CELL_KEY_COLUMNS, "slot"],
        "left",
    )
    within_horizon = (F.col("last") >= F.col("at")) | (
        F.col("next") <= F.col("at") + to_micros(horizon)
    )
    return salted_requests.join(salted_recs, request_keys.columns).select(
        "request_id",
        *CELL_KEY_COLUMNS,
        "score",
        "rank",
        F.coalesce(within_horizon, F.lit(False)).alias("played")
    )


def _build_monthly_recommendations(
    watches: DataFrame, request_keys: DataFrame, k: int
) -> DataFrame:
    """Recommend for each month's requesting users, scanning the log once for all models."""
    monthly_cells = materialize(
        filter_valid_watches(watches)
        .groupBy(*CELL_KEY_COLUMNS, utc_month_start("received_at").alias("month"))
        .agg(F.count("*").cast("double").alias("weight"))
    )

    def recommend_for_month(month: date) -> DataFrame:
        grouped_history = monthly_cells.filter(F.col("month") < month).groupBy(
            CELL_KEY_COLUMNS
        )
        matrix = WatchedMatrix.from_cells(
            grouped_history.agg(F.sum("weight").alias("weight"))
        )
        month_requests = request_keys.filter(F.col("month") == month)
        recs = recommend_users(Model.from_matrix(matrix), month_requests, k)
        return materialize(recs.withColumn("month", F.lit(month)))

    # If there are no requests, use a placeholder month to produce an empty result.
    months = request_keys.agg(F.collect_set("month")).first()[0] or [date(2000, 1, 1)]
    monthly_recs = []
    for batch in batched(sorted(months), MAX_CONCURRENT_MODELS):
        monthly_recs += run_concurrently(
            watches.sparkSession,
            *[partial(recommend_for_month, month) for month in batch]
        )
    return reduce(DataFrame.union, monthly_recs)


def _aggregate_plays_by_slot(
    watches: DataFrame, recs: DataFrame, horizon: timedelta
) -> DataFrame:
    """Aggregate play times by recommended user-movie pair and time slot.

    ``last`` is the latest play in the slot and ``next`` is the earliest in the following slot.
    The slot length equals the horizon, so these two values can label every request in the slot.
    """
    watch_micros = F.unix_micros("watched_at")
    unpivot_expr = (
        "stack(2, slot, last, null, slot - 1, null, first) AS (slot, last, next)"
    )
    return (
        filter_timestamped_watches(watches)
        .groupBy(
            *CELL_KEY_COLUMNS, time_slot_index(watch_micros, horizon).alias("slot")
        )
        .agg(F.min(watch_micros).alias("first"), F.max(watch_micros).alias("last"))
        .join(recs, CELL_KEY_COLUMNS, "left_semi")
        .selectExpr(*CELL_KEY_COLUMNS, unpivot_expr)
        .groupBy(*CELL_KEY_COLUMNS, "slot")
        .agg(F.max("last").alias("last"), F.min("next").alias("next"))
    )
