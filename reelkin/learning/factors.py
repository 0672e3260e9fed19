"""Matrix factorization recommendations from latent user and movie factors."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.ordering import score_key
from reelkin.operators.dot_products import DotProducts
from reelkin.operators.factorization import Factorization
from reelkin.operators.vectors import Vectors
from reelkin.recommender.matrix import CELL_COLUMNS, CELL_KEY_COLUMNS
from reelkin.recommender.scoring import DEFAULT_TOP_K, to_recommendations
from reelkin.sources.parquet import read_parquet, store_parquet

FACTORS_SCHEMA = "side string, entity_id bigint, factors array<double>"
# Factor scores are small, so they are compared and reported at higher precision than other scores.
_FACTOR_SCORE_DECIMALS = 12


def learn_factors(cells: DataFrame, estimator: Factorization) -> DataFrame:
    """Learn ``(side, entity_id, factors)`` for each user and movie in materialized matrix cells."""
    user_factors, movie_factors = estimator.fit(cells.select(CELL_COLUMNS))
    factors = user_factors.select(F.lit("user"), "*").union(
        movie_factors.select(F.lit("movie"), "*")
    )
    return factors.toDF("side", "entity_id", "factors")


def save_factors(factors: DataFrame, path: str) -> None:
    """Write user and movie factors as one table, so that they are always replaced together."""
    store_parquet(factors, path, FACTORS_SCHEMA)


def load_factors(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, FACTORS_SCHEMA)


def recommend_by_factors(
    factors: DataFrame, rank: int, cells: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend each user's top ``k`` movies, excluding those already watched in ``cells``."""
    user_vectors, movie_vectors = (
        Vectors.dense(factors.filter(F.col("side") == side).drop("side"), rank)
        for side in ("user", "movie")
    )
    scores = DotProducts(user_vectors, movie_vectors).skipping(
        cells.select(CELL_KEY_COLUMNS)
    )
    recs = to_recommendations(
        scores.best(k, bound=-math.inf, places=_FACTOR_SCORE_DECIMALS)
    )
    return recs.withColumn(
        "score",
        score_key("score", _FACTOR_SCORE_DECIMALS) / 10.0**_FACTOR_SCORE_DECIMALS,
    )
