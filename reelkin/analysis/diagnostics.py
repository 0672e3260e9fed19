"""Model diagnostics for hash collisions, IDF drift and popularity skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_bucket
from reelkin.functions.terms import smoothed_idf
from reelkin.functions.utc import format_month, utc_month_start
from reelkin.operators.dot_products import DotProducts
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.ranking import with_running_totals
from reelkin.operators.vectors import Vectors
from reelkin.recommender.features import join_by_bucket
from reelkin.recommender.matrix import compute_movie_stats, filter_timestamped_watches
from reelkin.recommender.model import Model
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize, materialize_with_count


def build_collision_report(
    cells: DataFrame, feature_counts: Sequence[int]
) -> DataFrame:
    """How many movies and matrix cells hashing merges, in one row per feature count."""
    cells = materialize(cells.select("user_id", "movie_id"))
    bucket_keys = ["feature_count", "bucket"]
    bucket_structs = [
        F.struct(F.lit(count), hash_bucket("movie_id", count))
        for count in feature_counts
    ]
    assignments, assignment_count = materialize_with_count(
        cells.select("movie_id")
        .distinct()
        .select("*", F.inline(F.array(*bucket_structs)).alias(*bucket_keys))
    )
    bucket_sizes = assignments.groupBy(bucket_keys).agg(F.count("*").alias("movies"))
    has_collision = F.col("movies") > 1
    colliding_movies = assignments.join(
        bucket_sizes.filter(has_collision), bucket_keys, "left_semi"
    )
    merged_counts = (
        cells.join(broadcast_if_small(colliding_movies, assignment_count), "movie_id")
        .groupBy(*bucket_keys, "user_id")
        .agg((F.count("*") - 1).alias("merged"))
    )
    all_feature_counts = cells.sparkSession.range(1).select(
        F.explode(F.lit(list(feature_counts))).alias("feature_count")
    )
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [all_feature_counts, bucket_sizes, merged_counts],
    )
    return (
        metrics.groupBy("feature_count")
        .agg(
            F.sum("movies").alias("movie_count"),
            F.count("movies").alias("used_buckets"),
            F.sum(F.when(has_collision, F.col("movies"))).alias("colliding_movies"),
            F.max("movies").alias("largest_bucket"),
            F.sum("merged").alias("merged_cells"),
        )
        .fillna(0)
    )


def measure_hashing_effect(model: Model, users: DataFrame) -> DataFrame:
    """Compare each user's neighbours under hashed features and under TF-IDF on raw movie ids."""
    matrix = model.matrix
    target_ids = materialize(users.select(F.col("user_id").alias("id")).distinct())
    raw_weight = F.col("weight") * smoothed_idf(matrix.user_count, F.col("viewers"))
    raw_features = matrix.with_movie_columns(compute_movie_stats(matrix.cells)).select(
        "user_id", "movie_id", raw_weight.alias("weight")
    )

    def compute_neighbour_stats(vectors: Vectors, prefix: str) -> DataFrame:
        stats = DotProducts(vectors.pick(target_ids), vectors).without_self().tally()
        return stats.toDF("user_id", f"{prefix}_neighbours", f"{prefix}_cosine_sum")

    hashed_stats, raw_stats, no_zero_idf_buckets = run_concurrently(
        model.spark,
        lambda: compute_neighbour_stats(model.user_vectors, "hashed"),
        lambda: compute_neighbour_stats(
            Vectors.pack(raw_features, matrix.movie_count, unit=True), "raw"
        ),
        model.idf.buckets.filter(F.col("idf") == 0).isEmpty,
    )
    report = (
        matrix.cells_of(users)
        .select("user_id")
        .distinct()
        .join(hashed_stats, "user_id", "left")
        .join(raw_stats, "user_id", "left")
    )
    # Hashing preserves every raw neighbour, except in buckets shared by all users (zero IDF).
    if no_zero_idf_buckets:
        report = report.withColumn("either_neighbours", F.col("hashed_neighbours"))
    else:
        combined_vectors = Vectors.pack(
            _combine_hashed_and_raw_entries(model, raw_features), matrix.movie_count
        )
        report = report.join(
            compute_neighbour_stats(combined_vectors, "either"), "user_id", "left"
        )
    return report.fillna(0).select(
        "user_id",
        "hashed_neighbours",
        "raw_neighbours",
        (F.col("either_neighbours") - F.col("raw_neighbours")).alias(
            "false_neighbours"
        ),
        "hashed_cosine_sum",
        "raw_cosine_sum",
    )


def _combine_hashed_and_raw_entries(model: Model, raw_features: DataFrame) -> DataFrame:
    """Build entries that overlap for two users if and only if they are hashed or raw neighbours."""
    positive_features = raw_features.filter(F.col("weight") > 0).withColumn(
        "bucket", hash_bucket("movie_id", model.feature_count)
    )
    bucket_representatives = (
        positive_features.groupBy("bucket")
        .agg(F.min("movie_id").alias("stand_in"))
        .join(model.idf.buckets.filter(F.col("idf") > 0), "bucket", "left_semi")
    )
    joined = join_by_bucket(
        positive_features, bucket_representatives, model.feature_count
    )
    return joined.select(
        "user_id", F.coalesce("stand_in", "movie_id"), F.lit(1.0)
    ).distinct()


def compute_monthly_idf(watches: DataFrame, feature_count: int) -> DataFrame:
    """Compute each watched bucket's IDF per UTC month, along with the previous month's IDF."""
    user_buckets = materialize(
        filter_timestamped_watches(watches)
        .select(
            utc_month_start("watched_at").alias("month"),
            "user_id",
            hash_bucket("movie_id", feature_count).alias("bucket"),
        )
        .distinct()
    )
    user_counts, doc_freqs = run_concurrently(
        watches.sparkSession,
        lambda: materialize(
            user_buckets.groupBy("month").agg(F.count_distinct("user_id"))
        ),
        lambda: materialize(user_buckets.groupBy("month", "bucket").count()),
    )

    def shift_to_next_month(df: DataFrame) -> DataFrame:
        return df.withColumn("month", F.add_months("month", 1))

    def idf(user_count_col: str, doc_freq_col: str) -> Column:
        return smoothed_idf(F.col(user_count_col), F.zeroifnull(doc_freq_col))

    join_keys = ["month", "bucket"]
    return (
        doc_freqs.toDF(*join_keys, "doc_freq")
        .join(
            shift_to_next_month(doc_freqs).toDF(*join_keys, "previous_doc_freq"),
            join_keys,
            "left",
        )
        .join(user_counts.toDF("month", "users"), "month")
        .join(
            shift_to_next_month(user_counts).toDF("month", "previous_users"),
            "month",
            "left",
        )
        .select(
            format_month("month").alias("watch_month"),
            "bucket",
            "doc_freq",
            idf("users", "doc_freq").alias("idf"),
            idf("previous_users", "previous_doc_freq").alias("previous_idf"),
        )
    )


def rank_movies_by_popularity(cells: DataFrame) -> DataFrame:
    """Rank all movies by descending viewer count, with their cumulative share of watches."""
    movie_stats = materialize(compute_movie_stats(cells))
    movie_count, total_watches = movie_stats.agg(
        F.count("*"), F.zeroifnull(F.sum("watch_count"))
    ).first()
    order_by = [F.desc("viewers"), F.col("movie_id")]
    running_totals = {"rank": F.lit(1), "so_far": F.col("watch_count")}
    return with_running_totals(
        movie_stats, [], order_by, running_totals, largest_group=movie_count
    ).select(
        *movie_stats.columns,
        F.col("rank").cast("int"),
        (F.col("so_far") / total_watches).alias("cumulative_share"),
    )
