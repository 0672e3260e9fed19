"""Exact recommendations. A movie's score is the sum of its viewers' cosine similarities to the
target user, weighted by watch count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_shard
from reelkin.functions.ordering import (
    SCORE_DECIMALS,
    order_by_score_desc,
    rounding_lower_bound,
)
from reelkin.operators.dot_products import DotProducts
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.vector_sums import sum_vectors
from reelkin.operators.vectors import Vectors
from reelkin.recommender.matrix import (
    CELL_COLUMNS,
    CELL_KEY_COLUMNS,
    WatchedMatrix,
    compute_movie_stats,
)
from reelkin.recommender.model import Model
from reelkin.recommender.neighbours import audience_cosines
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize, materialize_with_metrics

DEFAULT_TOP_K = 5
# Number of salt buckets per user, used to mitigate skew when joining requests.
REQUEST_SALT_BUCKETS = 256


def to_recommendations(dot_products: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Convert ranked dot products to ``(<id_col>, movie_id, score, rank)``."""
    ranked = dot_products.select(
        "left_id", "right_id", "dot", F.col("rank").cast("int")
    )
    return ranked.toDF(id_col, "movie_id", "score", "rank")


def select_top_movies(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` rows of ``(user_id, movie_id, score)`` per user, adding ``rank``."""
    return top_k_per_group(
        scores, ["user_id"], order_by_score_desc("score", "movie_id"), k
    )


def score_movies(neighbours: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute ``(user_id, movie_id, score)`` from ``(user_id, neighbour_id, cosine)`` and cells.

    A join shuffles one row per (user, neighbour, movie), so for more than one user the
    neighbours' watch histories are summed as vectors instead.
    """
    cosines, metrics = materialize_with_metrics(
        neighbours.select("user_id", "neighbour_id", "cosine"),
        users=F.approx_count_distinct("user_id"),
    )
    if metrics["users"] > 1:
        histories = WatchedMatrix.over(cells).histories()
        return (
            sum_vectors(cosines, histories, metrics["users"])
            .entries()
            .toDF(*CELL_KEY_COLUMNS, "score")
        )
    return (
        cosines.join(cells.withColumnRenamed("user_id", "neighbour_id"), "neighbour_id")
        .groupBy(CELL_KEY_COLUMNS)
        .agg(F.sum(F.col("cosine") * F.col("weight")).alias("score"))
    )


def recommend_one_user(model: Model, user_id: int, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` movies for one user in the model.

    For a single user, two joins are cheaper than using the movie profiles.
    """
    is_target_user = F.col("user_id") == user_id
    neighbours = (
        audience_cosines(model, model.features.filter(is_target_user), "user_id")
        .filter(~is_target_user & (F.col("cosine") > 0))
        .withColumnRenamed("user_id", "neighbour_id")
        .withColumn("user_id", F.lit(user_id).cast("long"))
    )
    return select_top_movies(score_movies(neighbours, model.matrix.cells), k)


def score_users(
    model: Model, target_vectors: Vectors, target_cells: DataFrame
) -> DotProducts:
    """Score movies for users in the model, excluding each user's own contribution."""
    return DotProducts(target_vectors, model.movie_profiles).discounting(
        target_cells.select(CELL_COLUMNS)
    )


def score_unseen_movies(
    model: Model, target_vectors: Vectors, target_cells: DataFrame
) -> DotProducts:
    """Score unwatched movies for users in the model."""
    return DotProducts(target_vectors, model.movie_profiles).skipping(
        target_cells.select(CELL_KEY_COLUMNS)
    )


def recommend_users(
    model: Model, users: DataFrame | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` movies per user, including watched ones. Defaults to all users."""
    scores = score_users(model, model.vectors_of(users), model.matrix.cells_of(users))
    return to_recommendations(scores.best(k))


def recommend_unseen(
    model: Model, users: DataFrame | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` unwatched movies per user. Defaults to all users."""
    scores = score_unseen_movies(
        model, model.vectors_of(users), model.matrix.cells_of(users)
    )
    return to_recommendations(scores.best(k))


def recommend_from_catalogue(
    model: Model, users: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unwatched movies from a catalogue, with their ``title``."""
    catalogue_cells = model.matrix.cells.join(movies, "movie_id", "left_semi")
    watched = model.matrix.cells_of(users).select(CELL_KEY_COLUMNS)
    scores = DotProducts(
        model.vectors_of(users), model.profiles_from(catalogue_cells)
    ).skipping(watched)
    with_titles = to_recommendations(scores.best(k)).join(movies, "movie_id")
    return with_titles.select("user_id", "movie_id", "title", "score", "rank")


def recommend_users_for_movies(model: Model, k: int) -> DataFrame:
    """Return the top ``k`` users per movie among those who have not watched it.

    The output columns are ``(movie_id, user_id, score, rank)``.
    """
    top_users = score_unseen_movies(
        model, model.user_vectors, model.matrix.cells
    ).best_per_right(k)
    return to_recommendations(top_users).select("movie_id", "user_id", "score", "rank")


def rank_movies(model: Model, users: DataFrame) -> DataFrame:
    """Rank all movies in the model by score for each given user, including zero scores."""
    scores = score_users(model, model.vectors_of(users), model.matrix.cells_of(users))
    return to_recommendations(scores.ranked())


def rank_basket_movies(model: Model, baskets: DataFrame) -> DataFrame:
    """Rank all movies in the model by score for each basket, including zero scores."""
    scores = DotProducts(model.basket_vectors(baskets), model.movie_profiles)
    return to_recommendations(scores.ranked(), "basket_id")


def recommend_by_vectors(
    matrix: WatchedMatrix, vectors: Vectors, users: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend movies using the cosine similarities of arbitrary unit vectors.

    Negative similarities are included, so contributions can cancel out. A score is treated as
    positive only if it is still positive after rounding.
    """
    watches = matrix.cells.select("movie_id", "user_id", "weight")
    profiles = sum_vectors(watches, vectors, matrix.movie_count)
    target_vectors = vectors.pick(users.select(F.col("user_id").alias("id")).distinct())
    scores = DotProducts(target_vectors, profiles).discounting(
        matrix.cells_of(users).select(CELL_COLUMNS)
    )
    return to_recommendations(
        scores.best(k, bound=rounding_lower_bound(10.0**-SCORE_DECIMALS))
    )


def serve_requests(model: Model, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, user_id, movie_id, score, rank)`` rows for each request.

    Requests are ``(request_id, user_id, max_count)`` rows. Each user is scored once, for their
    largest requested count. One user may account for most requests, so to avoid skew the results
    are truncated to each requested count and replicated per salt before the join to the requests.
    """
    salted_requests = requests.select(
        "request_id",
        "user_id",
        F.coalesce("max_count", F.lit(DEFAULT_TOP_K)).alias("wanted"),
        hash_shard("request_id", REQUEST_SALT_BUCKETS).alias("salt"),
    ).filter(F.col("user_id").isNotNull() & (F.col("wanted") > 0))
    request_keys = salted_requests.drop("request_id").distinct()
    max_counts = request_keys.groupBy(F.col("user_id").alias("id")).agg(
        F.max("wanted").alias("wanted")
    )

    scores = score_users(
        model, model.user_vectors.pick(max_counts), model.matrix.cells_of(request_keys)
    )
    recommendations = to_recommendations(scores.best("wanted"))
    salted_results = request_keys.join(recommendations, "user_id").filter(
        F.col("rank") <= F.col("wanted")
    )
    responses = salted_requests.join(salted_results, ["user_id", "wanted", "salt"])
    return responses.select("request_id", "user_id", "movie_id", "score", "rank")


def recommend_baskets(
    model: Model, baskets: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``(basket_id, movie_id, score, rank)`` for baskets that are not in the model."""
    scores = DotProducts(model.basket_vectors(baskets), model.movie_profiles)
    return to_recommendations(scores.best(k), "basket_id")


def recommend_baskets_with_fallback(
    model: Model, baskets: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend ``k`` movies per basket, padding with the most popular movies if needed."""
    # The k most popular movies are enough to pad a list, even if it already contains some of them.
    popular = (
        compute_movie_stats(model.matrix.cells)
        .orderBy(F.desc("viewers"), "movie_id")
        .take(k)
    )
    popular_ids = F.lit([row.movie_id for row in popular]).cast("array<bigint>")
    fallbacks = baskets.select(
        "basket_id", F.posexplode(popular_ids).alias("place", "movie_id")
    )
    fallbacks = fallbacks.withColumns(
        {"place": F.col("place") + k + 1, "score": F.lit(0.0)}
    )
    candidates = (
        recommend_baskets(model, baskets, k)
        .withColumnRenamed("rank", "place")
        .unionByName(fallbacks)
        .groupBy("basket_id", "movie_id")
        .agg(F.max("score").alias("score"), F.min("place").alias("place"))
        .withColumn("source", F.when(F.col("place") <= k, "model").otherwise("popular"))
    )
    return top_k_per_group(candidates, ["basket_id"], [F.col("place")], k).drop("place")


def recommend_from_neighbours(
    matrix: WatchedMatrix, neighbours: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend movies using only the given ``(user_id, neighbour_id, cosine)`` rows."""
    cosines = neighbours.select("user_id", "neighbour_id", "cosine")
    top_scores = sum_vectors(cosines, matrix.histories(), matrix.user_count, top=k)
    return select_top_movies(
        top_scores.entries().toDF("user_id", "movie_id", "score"), k
    )


def explain_recommendations(
    model: Model, recommendations: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` contributing neighbours for each recommendation.

    Each vector is tagged with its relevant movies rather than duplicated per movie, so a user
    pair's cosine similarity is computed once and reused for all the movies they share.
    """
    user_vectors = model.user_vectors
    recommendations = materialize(
        recommendations.withColumnRenamed("rank", "movie_rank")
    )
    vector_id = F.col("user_id").alias("id")
    recommended = recommendations.groupBy(vector_id).agg(
        F.collect_set("movie_id").alias("tags")
    )
    watched = (
        model.matrix.with_movie_columns(recommendations.select("movie_id").distinct())
        .groupBy(vector_id)
        .agg(F.collect_list(F.struct("movie_id", "weight")).alias("cells"))
        .selectExpr("id", "cells.movie_id as tags", "cells.weight as weights")
    )
    target_vectors, viewer_vectors = run_concurrently(
        model.spark,
        lambda: user_vectors.pick(recommended),
        lambda: user_vectors.pick(watched),
    )
    contributions = (
        DotProducts(target_vectors, viewer_vectors)
        .without_self()
        .best_per_tag(k)
        .toDF(*CELL_KEY_COLUMNS, "neighbour_id", "contribution", "neighbour_rank")
    )
    return contributions.join(recommendations, CELL_KEY_COLUMNS).select(
        "user_id",
        "movie_id",
        "neighbour_id",
        "score",
        "contribution",
        "movie_rank",
        "neighbour_rank",
    )
