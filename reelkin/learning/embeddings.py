"""Dense movie embeddings learned from users' watch sequences.

A movie's context is what its viewers play within the next few steps. Factorizing these
co-occurrence counts replaces skip-gram training (Levy and Goldberg, 2014) while keeping the model
distributed and scanning the log only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.dot_products import DotProducts
from reelkin.operators.factorization import Factorization
from reelkin.operators.ranking import rank_rows
from reelkin.operators.vectors import Vectors
from reelkin.recommender.matrix import filter_timestamped_watches
from reelkin.sources.scratch import materialize

EMBEDDING_METHOD = Factorization(rank=24, confidence=3.0, regularization=0.6, passes=5)


def compute_context_weights(watches: DataFrame, window_size: int) -> DataFrame:
    """Return ``(movie_id, next_id, weight)``, summing ``1 / steps`` over a forward context window.

    Rewatches count as separate steps, but redelivered events are deduplicated. Each movie is also
    paired with itself once, so that movies with no co-occurrences still get vectors.
    """
    plays = (
        filter_timestamped_watches(watches)
        .select("user_id", "watched_at", "movie_id")
        .distinct()
    )
    order_by = [F.col("watched_at"), F.col("movie_id")]
    history = materialize(
        rank_rows(plays, ["user_id"], order_by, "position").drop("watched_at")
    )
    lookahead = history.withColumn(
        "steps", F.explode(F.lit(list(range(1, window_size + 1))))
    )
    lookahead = lookahead.withColumn("position", F.col("position") + F.col("steps"))
    return (
        lookahead.join(
            history.withColumnRenamed("movie_id", "next_id"), ["user_id", "position"]
        )
        .select("movie_id", "next_id", "steps")
        .union(
            history.select("movie_id")
            .distinct()
            .select("movie_id", "movie_id", F.lit(1))
        )
        .groupBy("movie_id", "next_id")
        .agg(F.sum(1 / F.col("steps")).alias("weight"))
    )


def learn_embeddings(
    watches: DataFrame,
    estimator: Factorization = EMBEDDING_METHOD,
    window_size: int = 3,
) -> DataFrame:
    """Learn ``(movie_id, embedding, leads, follows)`` for every movie with a timestamped watch.

    The dot product of movie A's ``leads`` and movie B's ``follows`` scores how likely B is to be
    played after A. ``embedding``, used for similarity, is the L2-normalized sum of both unit vectors.
    """
    target_factors, context_factors = estimator.fit(
        materialize(compute_context_weights(watches, window_size))
    )
    factors = target_factors.toDF("movie_id", "leads").join(
        context_factors.toDF("movie_id", "follows"), "movie_id"
    )
    vector_sum = F.zip_with(
        _l2_normalize("leads"), _l2_normalize("follows"), lambda a, b: a + b
    )
    return factors.select(
        "movie_id", _l2_normalize(vector_sum).alias("embedding"), "leads", "follows"
    )


def _l2_normalize(vector: Column | str) -> Column:
    def divide_by_norm(squared_norm: Column) -> Column:
        return F.transform(
            vector,
            lambda value: F.zeroifnull(F.try_divide(value, F.sqrt(squared_norm))),
        )

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, value: acc + value * value, divide_by_norm
    )


def with_watch_next(embeddings: DataFrame, rank: int, k: int) -> DataFrame:
    """Return ``(movie_id, embedding, watch_next)`` with the top ``k`` other movies to play next."""
    target_vectors = Vectors.dense(
        embeddings.select("movie_id", _l2_normalize("leads")), rank
    )
    context_vectors = Vectors.dense(embeddings.select("movie_id", "follows"), rank)
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "right_id")))["right_id"]
    recs = (
        DotProducts(target_vectors, context_vectors)
        .without_self()
        .best(k)
        .groupBy(F.col("left_id").alias("movie_id"))
        .agg(ranked_ids.alias("watch_next"))
    )
    return embeddings.join(recs, "movie_id", "left").select(
        "movie_id", "embedding", F.coalesce("watch_next", F.array()).alias("watch_next")
    )
