"""Estimates from sketches and samples, for sizing a job before running it."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_bucket, hash_uniform
from reelkin.functions.terms import smoothed_idf
from reelkin.functions.utc import format_month, utc_month_start
from reelkin.operators.dot_products import DotProducts
from reelkin.operators.vectors import Vectors
from reelkin.recommender.matrix import filter_valid_watches, filter_timestamped_watches
from reelkin.sources.scratch import materialize

# 2^13 HyperLogLog registers give a standard error of about 1.2% in at most 8 KB per sketch.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Minimum number of sampled user pairs, and of users per group, for the cosine distribution.
SAMPLED_PAIRS = 1_000_000
SAMPLE_GROUP_SIZE = 64

REACH_SCHEMA = "movie_id bigint, month date, sketch binary"


def _user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")


def _union_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def estimate_idf(watches: DataFrame, feature_count: int) -> DataFrame:
    """Estimate ``(bucket, doc_freq, user_count, idf)`` in one pass with per-bucket HLL sketches."""
    bucket = hash_bucket("movie_id", feature_count).alias("bucket")
    sketches = materialize(
        filter_valid_watches(watches).groupBy(bucket).agg(_user_sketch())
    )
    user_count = F.lit(sketches.agg(_union_estimate()).first()[0]).cast("long")
    doc_freq = F.least(F.hll_sketch_estimate("sketch"), user_count)
    return sketches.select(
        "bucket",
        doc_freq.alias("doc_freq"),
        user_count.alias("user_count"),
        smoothed_idf(user_count, doc_freq).alias("idf"),
    )


def build_reach_sketches(watches: DataFrame) -> DataFrame:
    """Build an HLL sketch of viewers for each movie and UTC month."""
    month = utc_month_start("watched_at").alias("month")
    return (
        filter_timestamped_watches(watches)
        .groupBy("movie_id", month)
        .agg(_user_sketch())
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate ``(movie_id, period, viewers)`` per month and for ``all``. Sketches may overlap."""
    return (
        sketches.groupingSets(
            [["movie_id", "month"], ["movie_id"]], "movie_id", "month"
        )
        .agg(_union_estimate().alias("viewers"))
        .withColumn("period", F.coalesce(format_month("month"), F.lit("all")))
        .select("movie_id", "period", "viewers")
    )


def estimate_basket_size_quantiles(
    watches: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate ``(percentile, basket_size)`` over all users. The 100th percentile is exact."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        filter_valid_watches(watches)
        .groupBy("user_id")
        .count()
        .agg(
            F.percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias(
                "sizes"
            )
        )
        .select(F.posexplode("sizes").alias("position", "basket_size"))
        .select(
            F.get(F.lit(list(percentiles)), "position").alias("percentile"),
            "basket_size",
        )
    )


def estimate_cosine_distribution(
    user_vectors: Vectors, threshold_percents: Sequence[int], seed: int = 42
) -> DataFrame:
    """Estimate the fraction of user pairs with a cosine similarity above each threshold.

    Returns ``(level_percent, pair_share)``. Users are randomly assigned to small groups. The
    within-group pairs form a uniform sample of all pairs that grows only linearly with user count.
    """
    user_count = user_vectors.row_count // user_vectors.parts
    group_count = max(
        1,
        min(
            user_count**2 // (2 * SAMPLED_PAIRS),
            math.ceil(user_count / SAMPLE_GROUP_SIZE),
        ),
    )
    grouped_vectors = user_vectors.with_rows(
        user_vectors.rows.withColumn(
            "group", F.floor(hash_uniform("id", seed) * group_count)
        )
    )
    group_sizes = grouped_vectors.rows.groupBy("group").agg(
        F.count_distinct("id").alias("size")
    )
    pair_count = (
        group_sizes.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0]
        or 0.0
    )
    counts = DotProducts(grouped_vectors).count_above(
        [percent / 100 for percent in threshold_percents]
    )
    return counts.select(
        F.get(F.lit(list(threshold_percents)), F.col("position").cast("int")).alias(
            "level_percent"
        ),
        F.try_divide("pairs", F.lit(pair_count)).alias("pair_share"),
    ).dropna()
