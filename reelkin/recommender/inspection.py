"""Model validation and summary statistics, for use before deployment."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_bucket
from reelkin.functions.terms import smoothed_idf
from reelkin.recommender.features import join_by_bucket
from reelkin.recommender.matrix import compute_user_stats
from reelkin.recommender.model import Model
from reelkin.recommender.store import ModelError, first_row
from reelkin.session import run_concurrently

_TOLERANCE = 1e-9


def validate_model(model: Model) -> DataFrame:
    """Return a one-row model summary, or raise :class:`ModelError` if artifacts are inconsistent.

    Artifacts are compared by order-independent checksums, so the large ones are never joined.
    """
    totals_by_artifact = {
        "matrix": _matrix_totals(model),
        "idf": _idf_totals(model),
        "features": _feature_totals(model),
    }
    matrix, idf, features = run_concurrently(
        model.spark,
        *[partial(first_row, name, df) for name, df in totals_by_artifact.items()],
    )
    user_counts = {matrix.user_count, features.user_count, model.idf.user_count}
    checks = {
        "'matrix', 'idf' and 'features' disagree on the number of users": len(
            user_counts
        )
        == 1,
        "'matrix' and 'features' disagree on the total": matrix.watch_count
        == features.watch_count,
        "'matrix' and 'features' disagree on users": matrix.by_user == features.by_user,
        "'hashing' and 'features' disagree on the feature count": (
            matrix.by_cell == features.by_cell
        ),
        "'idf' and 'features' disagree on who holds a bucket": idf.by_bucket
        == features.by_bucket,
        "'idf' disagrees with its own document frequencies": idf.wrong_values == 0,
        "'idf' and 'features' disagree on weights": math.isclose(
            features.weight_sum, features.expected_weight_sum, rel_tol=_TOLERANCE
        ),
    }
    if errors := [message for message, passed in checks.items() if not passed]:
        raise ModelError("; ".join(errors))

    counts = {
        "user_count": matrix.user_count,
        "movie_count": matrix.movie_count,
        "matrix_cells": matrix.cells,
        "watch_count": matrix.watch_count,
        "used_buckets": idf.used_buckets,
        "feature_cells": features.cells,
        "zero_vector_users": features.zero_vectors,
    }
    return model.spark.range(1, numPartitions=1).select(
        F.lit(model.feature_count).alias("feature_count"),
        *[F.lit(count).cast("long").alias(name) for name, count in counts.items()],
        F.lit(features.weight_sum).alias("weight_sum"),
    )


def describe_users(model: Model) -> DataFrame:
    """Return ``(user_id, watch_count, movie_count, bucket_count, norm)`` per user in the model."""
    vector_stats = model.features.groupBy("user_id").agg(
        F.count("*").alias("bucket_count"),
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
    )
    user_stats = compute_user_stats(model.matrix.cells).join(vector_stats, "user_id")
    return user_stats.select(
        "user_id", "watch_count", "movie_count", "bucket_count", "norm"
    )


def _sum_or_zero(value: Column | str) -> Column:
    return F.zeroifnull(F.sum(value))


def _checksum(count: Column, *key_cols: Column | str) -> Column:
    """Return a checksum that matches across tables with the same total ``count`` per key."""
    return _sum_or_zero(
        F.hash(*key_cols).cast("decimal(10, 0)") * count.cast("decimal(18, 0)")
    )


def _matrix_totals(model: Model) -> DataFrame:
    weight = F.col("weight")
    bucket = hash_bucket("movie_id", model.feature_count)
    return model.matrix.cells.agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.count("*").alias("cells"),
        _sum_or_zero(weight).cast("long").alias("watch_count"),
        _checksum(weight, "user_id").alias("by_user"),
        _checksum(weight, "user_id", bucket).alias("by_cell"),
    )


def _idf_totals(model: Model) -> DataFrame:
    abs_error = F.abs(
        F.col("idf") - smoothed_idf(model.idf.user_count, F.col("doc_freq"))
    )
    return model.idf.buckets.agg(
        F.count_if(F.col("doc_freq") > 0).alias("used_buckets"),
        (F.count("*") - F.count_if(abs_error <= _TOLERANCE)).alias("wrong_values"),
        _checksum(F.col("doc_freq"), "bucket").alias("by_bucket"),
    )


def _feature_totals(model: Model) -> DataFrame:
    tf = F.col("tf")
    aggregations = {
        "cells": F.count("*"),
        "watch_count": F.sum(tf),
        "weight_sum": F.sum("weight"),
        "expected_weight_sum": F.sum(tf * F.col("idf")),
        "by_user": _checksum(tf, "user_id"),
        "by_cell": _checksum(tf, "user_id", "bucket"),
        "by_bucket": _checksum(F.lit(1), "bucket"),
    }
    return (
        join_by_bucket(model.features, model.idf.buckets, model.feature_count)
        .groupBy("user_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .agg(
            F.count("*").alias("user_count"),
            F.count_if(F.col("weight_sum") == 0).alias("zero_vectors"),
            *[_sum_or_zero(name).alias(name) for name in aggregations],
        )
    )
