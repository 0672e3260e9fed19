"""Queries for movie similarity by viewer overlap or synopsis, and related recommendations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.analysis.bundles import find_frequent_itemsets
from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import Inputs
from reelkin.recommender import co_watching, content

_OVERLAPS = f"""{sql.cells()}, {sql.MOVIE_STATS},
shared AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared_users
    FROM cells a JOIN cells b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL),
sized AS (
    SELECT shared.*, a.viewers, b.viewers AS other_viewers,
        shared_users / sqrt(a.viewers * b.viewers) AS cosine
    FROM shared JOIN audiences a USING (movie_id) JOIN audiences b ON b.movie_id = similar_id),
shortlists AS {sql.ranked("sized", "movie_id", "cosine", "similar_id", k=10)}"""

_SYNOPSES = rf"""
words AS (
    SELECT movie_id, word, count(*) AS tf
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(synopsis), '\pL+')) AS word FROM movies)
    GROUP BY ALL),
weighted AS (
    SELECT movie_id, word, tf * ln((m + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
    FROM words, (SELECT count(DISTINCT movie_id) AS m FROM words)),
synopses AS {sql.l2_normalize("weighted", "movie_id")}"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by cosine similarity of their viewer sets.

    Used for "more like this" recommendations.
    """
    return co_watching.find_similar_movies_by_viewers(
        Inputs(spark, data_dir).matrix(), k=10
    )


SIMILAR_MOVIES_SQL = f"""
WITH {_OVERLAPS} SELECT movie_id, similar_id, shared_users, cosine, rank FROM shortlists"""


def co_watch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules with at least three shared viewers and 20% confidence.

    Lift distinguishes a real association from a consequent that is simply popular.
    """
    return co_watching.mine_association_rules(Inputs(spark, data_dir).matrix())


CO_WATCH_RULES_SQL = f"""
WITH {_OVERLAPS}
SELECT movie_id, similar_id AS also_id, shared_users, shared_users / viewers AS confidence,
    confidence * m / other_viewers AS lift
FROM sized, corpus WHERE shared_users >= 3 AND 5 * shared_users >= viewers"""


def recommend_by_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unwatched movies per user from the ten most similar to each watched movie.

    Item-based recommendations are easy to explain, and movie similarities change slowly.
    """
    matrix = Inputs(spark, data_dir).matrix()
    similar_movies_df = co_watching.find_similar_movies_by_viewers(matrix, k=10)
    return co_watching.recommend_from_similar(matrix.cells, similar_movies_df)


RECOMMEND_BY_SIMILAR_MOVIES_SQL = f"""
WITH {_OVERLAPS},
scores AS (
    SELECT user_id, similar_id AS movie_id, sum(cosine) AS score
    FROM cells JOIN shortlists USING (movie_id) GROUP BY user_id, similar_id)
FROM {sql.ranked(sql.UNSEEN_SCORES)}"""


def recommend_by_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unwatched movies per requesting user by three-step random walk probability.

    Each step divides by node degree, which down-weights popular movies and heavy users.
    """
    inputs = Inputs(spark, data_dir)
    return co_watching.recommend_by_walk(inputs.matrix(), inputs.requested_users())


RECOMMEND_BY_RANDOM_WALK_SQL = f"""
WITH {sql.cells()},
edges AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS seen,
        count(*) OVER (PARTITION BY movie_id) AS viewers FROM cells),
reached AS (
    SELECT a.user_id, b.user_id AS via, sum(1 / a.seen / a.viewers) AS chance
    FROM edges a JOIN edges b USING (movie_id) WHERE a.user_id IN {sql.REQUESTING_USERS} GROUP BY ALL),
scores AS (
    SELECT reached.user_id, movie_id, sum(chance / seen) AS score
    FROM reached JOIN edges ON edges.user_id = via GROUP BY ALL)
FROM {sql.ranked(sql.UNSEEN_SCORES, places=12)}"""


def similar_movies_by_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue movie's five most similar movies by synopsis TF-IDF similarity.

    No watch history is required, so this also works for new releases.
    """
    synopsis_vectors = content.synopsis_vectors(Inputs(spark, data_dir).table("movies"))
    return content.similar_by_synopsis(synopsis_vectors, k=5)


SIMILAR_MOVIES_BY_SYNOPSIS_SQL = f"""
WITH {_SYNOPSES},
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.unit * b.unit) AS cosine
    FROM synopses a JOIN synopses b USING (word) WHERE a.movie_id <> b.movie_id GROUP BY ALL)
FROM {sql.ranked("cosines", "movie_id", "cosine", "similar_id")}"""


def recommend_by_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unwatched movies per requesting user by synopsis similarity to their history.

    Unlike neighbour-based scoring, this can recommend cold-start movies with no viewers.
    """
    inputs = Inputs(spark, data_dir)
    cells_df = inputs.cells().join(inputs.requested_users(), "user_id", "left_semi")
    return content.recommend_by_content(
        content.synopsis_vectors(inputs.table("movies")), cells_df
    )


RECOMMEND_BY_SYNOPSIS_SQL = f"""
WITH {sql.cells()}, {_SYNOPSES},
profiles AS (
    SELECT user_id, word, sum(plays * unit) AS weight
    FROM cells JOIN synopses USING (movie_id) WHERE user_id IN {sql.REQUESTING_USERS} GROUP BY ALL),
scores AS (
    SELECT user_id, movie_id, sum(a.unit * b.unit) AS score
    FROM {sql.l2_normalize("profiles", "user_id")} a JOIN synopses b USING (word) GROUP BY ALL)
FROM {sql.ranked(sql.UNSEEN_SCORES)}"""


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of one to four movies watched by at least five users and 0.5% of all users.

    These are candidates for collections and bundles.
    """
    matrix = Inputs(spark, data_dir).matrix()
    min_support = max(5, math.ceil(matrix.user_count / 200))
    return find_frequent_itemsets(matrix, min_support, max_size=4).select(
        F.array_join(F.col("movie_ids").cast("array<string>"), ",").alias("movie_set"),
        F.size("movie_ids").alias("set_size"),
        "support",
    )


def _itemset_cte_sql(size: int) -> str:
    return f"""
sets_{size} AS (
    SELECT user_id, b.movie_id, movie_set || ',' || b.movie_id AS movie_set, {size} AS set_size
    FROM sets_{size - 1} a JOIN (SELECT user_id, movie_id FROM sets_1) b USING (user_id), corpus
    WHERE a.movie_id < b.movie_id
    QUALIFY count(*) OVER (PARTITION BY a.movie_set, b.movie_id) >= greatest(5, m / 200))"""


FREQUENT_MOVIE_SETS_SQL = f"""
WITH {sql.cells()},
sets_1 AS (
    SELECT user_id, movie_id, movie_id::VARCHAR AS movie_set, 1 AS set_size FROM cells, corpus
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= greatest(5, m / 200)),
{_itemset_cte_sql(2)}, {_itemset_cte_sql(3)}, {_itemset_cte_sql(4)}
SELECT movie_set, set_size, count(*) AS support
FROM (FROM sets_1 UNION ALL FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY ALL"""
