"""Item-item collaborative filtering on shared viewers. Ignores repeat watches and uses unhashed ids.

Summing the history vectors of a movie's viewers gives its co-occurrence count with every other
movie. The sums are pruned in the task that computes them, which avoids enumerating all movie pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.ordering import order_by_score_desc
from reelkin.operators.dot_products import DotProducts
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.vector_sums import sum_vectors
from reelkin.operators.vectors import Vectors
from reelkin.recommender.matrix import (
    CELL_COLUMNS,
    CELL_KEY_COLUMNS,
    WatchedMatrix,
    compute_user_stats,
    compute_movie_stats,
)
from reelkin.recommender.scoring import (
    DEFAULT_TOP_K,
    to_recommendations,
    select_top_movies,
)
from reelkin.session import MAX_TASKS, round_up_to_core_multiple, run_concurrently
from reelkin.sources.scratch import materialize, materialize_with_count

# Random walk probabilities are too small to distinguish at the default rounding precision.
WALK_PLACES = 12
# Target number of candidate rows aggregated per task.
TASK_OFFERS = 2_000_000


def find_similar_movies_by_viewers(matrix: WatchedMatrix, k: int) -> DataFrame:
    """Return the top ``k`` ``(movie_id, similar_id, shared_users, cosine, rank)`` per movie."""
    viewer_counts = materialize(
        compute_movie_stats(matrix.cells).select("movie_id", "viewers")
    )
    normalized = matrix.with_movie_columns(viewer_counts).withColumn(
        "weight", 1 / F.sqrt("viewers")
    )
    histories = Vectors.pack(normalized.select(CELL_COLUMNS), matrix.movie_count)
    # Take k + 1 neighbors because each movie also matches itself.
    neighbors = sum_vectors(
        normalized.select("movie_id", "user_id", "weight"),
        histories,
        matrix.movie_count,
        top=k + 1,
    )
    norm_product = F.sqrt(F.col("viewers").cast("double") * F.col("other_viewers"))
    similarities = (
        neighbors.entries()
        .toDF("movie_id", "similar_id", "dot")
        .filter(F.col("movie_id") != F.col("similar_id"))
        .join(viewer_counts, "movie_id")
        .join(viewer_counts.toDF("similar_id", "other_viewers"), "similar_id")
        .withColumn("shared_users", F.rint(F.col("dot") * norm_product).cast("long"))
        .withColumn("cosine", F.col("shared_users") / norm_product)
        .select("movie_id", "similar_id", "shared_users", "cosine")
    )
    return top_k_per_group(
        similarities, ["movie_id"], order_by_score_desc("cosine", "similar_id"), k
    )


def count_co_viewers(matrix: WatchedMatrix, min_support: Column) -> DataFrame:
    """Return ``(movie_id, also_id, shared_users, viewers, also_viewers)`` for frequent movie pairs.

    ``min_support`` is the minimum number of shared users, as an expression over the first movie's
    ``viewers``. Movies with fewer viewers than their own threshold are excluded from both sides.
    """
    viewer_counts = compute_movie_stats(matrix.cells).select(
        "movie_id", "viewers", min_support.alias("needed")
    )
    viewer_counts, movie_count = materialize_with_count(
        viewer_counts.filter(F.col("viewers") >= F.col("needed"))
    )
    cells = matrix.with_movie_columns(viewer_counts)
    histories = Vectors.pack(cells.select(*CELL_KEY_COLUMNS, F.lit(1.0)), movie_count)
    # Divide by just under each movie's minimum support so a single threshold of 1 applies to all.
    scale = F.col("needed") - 0.5
    weights = cells.select("movie_id", "user_id", 1 / scale)
    return (
        sum_vectors(weights, histories, movie_count, above=1.0)
        .entries()
        .toDF("movie_id", "also_id", "units")
        .filter(F.col("movie_id") != F.col("also_id"))
        .join(viewer_counts, "movie_id")
        .join(
            viewer_counts.select("movie_id", "viewers").toDF("also_id", "also_viewers"),
            "also_id",
        )
        .withColumn("shared_users", F.rint(F.col("units") * scale).cast("long"))
        .select("movie_id", "also_id", "shared_users", "viewers", "also_viewers")
    )


def mine_association_rules(
    matrix: WatchedMatrix, min_shared: int = 3, min_confidence_percent: int = 20
) -> DataFrame:
    """Return association rules as ``(movie_id, also_id, shared_users, confidence, lift)``."""
    min_support = F.greatest(
        F.lit(min_shared), F.ceil(F.col("viewers") * min_confidence_percent / 100)
    )
    confidence = F.col("shared_users") / F.col("viewers")
    lift = confidence * matrix.user_count / F.col("also_viewers")
    return count_co_viewers(matrix, min_support).select(
        "movie_id",
        "also_id",
        "shared_users",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def recommend_from_similar(
    cells: DataFrame, similarities: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unwatched movies by total similarity to their watched movies."""
    # Add each movie as its own candidate with a null cosine, which flags it as already watched.
    self_pairs = compute_movie_stats(cells).select(
        "movie_id", F.col("movie_id").alias("similar_id")
    )
    candidates, candidate_count = materialize_with_count(
        similarities.select(*self_pairs.columns, "cosine").unionByName(
            self_pairs, allowMissingColumns=True
        )
    )
    candidates_per_movie = broadcast_if_small(
        candidates.groupBy("movie_id").count(), candidate_count
    )
    joined_row_count = (
        cells.join(candidates_per_movie, "movie_id").agg(F.sum("count")).first()[0] or 0
    )
    num_partitions = min(
        round_up_to_core_multiple(cells.sparkSession, joined_row_count / TASK_OFFERS),
        MAX_TASKS,
    )
    # Repartition by user before the join to avoid shuffling the much larger join output.
    scores = (
        cells.repartition(num_partitions, "user_id")
        .join(broadcast_if_small(candidates, candidate_count), "movie_id")
        .groupBy("user_id", F.col("similar_id").alias("movie_id"))
        .agg(
            F.sum("cosine").alias("score"),
            F.every(F.isnotnull("cosine")).alias("unwatched"),
        )
    )
    return select_top_movies(scores.filter("unwatched").drop("unwatched"), k)


def recommend_by_walk(
    matrix: WatchedMatrix, users: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unwatched movies by user-movie-user-movie random walk probability.

    The last two steps are independent of the starting user, so they are summed once per movie pair.
    """
    cells = matrix.cells
    movie_count = matrix.movie_count
    transitions = matrix.with_user_columns(compute_user_stats(cells)).withColumn(
        "weight", 1 / F.col("movie_count")
    )

    def build_user_vectors() -> Vectors:
        first_step = transitions.join(users, "user_id", "left_semi").join(
            compute_movie_stats(cells), "movie_id"
        )
        probability = F.col("weight") / F.col("viewers")
        return Vectors.pack(
            first_step.select(*CELL_KEY_COLUMNS, probability), movie_count
        )

    def build_movie_vectors() -> Vectors:
        histories = Vectors.pack(
            cells.select(*CELL_KEY_COLUMNS, F.lit(1.0)), movie_count
        )
        return sum_vectors(
            transitions.select("movie_id", "user_id", "weight"), histories, movie_count
        )

    walk_scores = DotProducts(
        *run_concurrently(cells.sparkSession, build_user_vectors, build_movie_vectors)
    )
    unwatched = walk_scores.skipping(matrix.cells_of(users).select(CELL_KEY_COLUMNS))
    return to_recommendations(unwatched.best(k, places=WALK_PLACES))
