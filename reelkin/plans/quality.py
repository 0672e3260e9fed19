"""Queries for model evaluation and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.analysis import diagnostics, evaluation
from reelkin.analysis.backtest import backtest
from reelkin.analysis.evaluation import Holdout
from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import CUTOFF, Inputs
from reelkin.recommender.scoring import recommend_users

_TRIED_FEATURE_COUNTS = (1000, 10_000, 100_000)
_REPORTED_FEATURE_COUNTS = (*_TRIED_FEATURE_COUNTS, 1_000_000)


def _holdout_hits_sql(feature_count: int) -> str:
    return f"""(
WITH earlier AS (FROM {sql.TIMESTAMPED_WATCHES} WHERE watched_at < {sql.CUTOFF_TIME}),
{sql.model("earlier", feature_count)}, {sql.cosines()}, {sql.scores()}
SELECT user_id, count(*) AS relevant, count(rank) AS hits,
    coalesce(sum(1 / log2(rank + 1)), 0) AS gain
FROM (SELECT user_id, movie_id FROM {sql.TIMESTAMPED_WATCHES} EXCEPT SELECT user_id, movie_id FROM cells)
LEFT JOIN {sql.ranked(sql.UNSEEN_SCORES)} USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM cells) GROUP BY 1)"""


def holdout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's recommendations at the cutoff against movies first watched afterwards.

    Mean precision, recall and NDCG across users are the model's offline metrics.
    """
    holdout = Holdout.at(Inputs(spark, data_dir).table("watches"), CUTOFF)
    return evaluation.holdout_quality(holdout, DEFAULT_FEATURE_COUNT)


HOLDOUT_RANKING_QUALITY_SQL = f"""
SELECT user_id, relevant, hits, hits / 5 AS precision_at_5, hits / relevant AS recall_at_5,
    gain / list_sum(list_transform(range(least(5, relevant)), lambda i: 1 / log2(i + 2)))
        AS ndcg_at_5
FROM {_holdout_hits_sql(DEFAULT_FEATURE_COUNT)}"""


def tune_feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For three feature counts, the share of users who later watched something on their list.

    It shows how few buckets are enough.
    """
    holdout = Holdout.at(Inputs(spark, data_dir).table("watches"), CUTOFF)
    return evaluation.hit_rates(holdout, _TRIED_FEATURE_COUNTS)


TUNE_FEATURE_COUNT_SQL = " UNION ALL ".join(f"""
SELECT {count} AS feature_count, count(*) AS test_users, count(*) FILTER (hits > 0) AS hit_users,
    hit_users / nullif(test_users, 0) AS hit_rate
FROM {_holdout_hits_sql(count)}""" for count in _TRIED_FEATURE_COUNTS)


def leave_last_out_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each user's latest movie using a model trained with that movie held out.

    This covers every user with at least two movies, not only those active after a cutoff.
    """
    watches_df = Inputs(spark, data_dir).table("watches")
    return evaluation.hidden_movie_ranks(watches_df, DEFAULT_FEATURE_COUNT)


LEAVE_LAST_OUT_RANK_SQL = f"""
WITH hidden AS (
    SELECT user_id, first(movie_id ORDER BY watched_at DESC, movie_id) AS movie_id
    FROM {sql.TIMESTAMPED_WATCHES} w GROUP BY 1 HAVING count(DISTINCT w.movie_id) > 1),
shown AS (FROM {sql.TIMESTAMPED_WATCHES} ANTI JOIN hidden USING (user_id, movie_id)),
{sql.model("shown")}, {sql.cosines()}, {sql.scores()}
SELECT user_id, movie_id, coalesce(score, 0) AS score, rank
FROM hidden LEFT JOIN {sql.ranked(sql.UNSEEN_SCORES, k=None)} USING (user_id, movie_id)"""


def backtest_monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies per historical request and flag those played within a week.

    Each request uses that month's model, trained only on data received before the month began,
    so the results reflect what would have been served.
    """
    inputs = Inputs(spark, data_dir)
    return backtest(inputs.table("watches"), inputs.table("rec_requests"))


BACKTEST_MONTHLY_RETRAINING_SQL = f"""
WITH asked AS (
    SELECT *, date_trunc('month', timezone('UTC', requested_at)) AS era FROM rec_requests),
cells AS (
    SELECT era, user_id, movie_id, count(*) AS plays
    FROM (SELECT DISTINCT era FROM asked) JOIN {sql.VALID_WATCHES} ON timezone('UTC', received_at) < era
    GROUP BY ALL),
tf AS (
    SELECT era, user_id, bucket, sum(plays) AS tf
    FROM cells JOIN {sql.buckets("cells")} USING (movie_id) GROUP BY ALL),
features AS (
    SELECT *, tf * ln((count(DISTINCT user_id) OVER (PARTITION BY era) + 1)
        / (count(*) OVER (PARTITION BY era, bucket) + 1)) AS weight
    FROM tf),
units AS {sql.l2_normalize("features", "era, user_id")},
cosines AS (
    SELECT era, a.user_id AS asker, b.user_id, sum(a.unit * b.unit) AS cosine
    FROM (FROM units SEMI JOIN asked USING (era, user_id)) a JOIN units b USING (era, bucket)
    WHERE a.user_id <> b.user_id GROUP BY ALL),
scores AS (
    SELECT era, asker AS user_id, movie_id, sum(cosine * plays) AS score
    FROM cosines JOIN cells USING (era, user_id) GROUP BY ALL)
SELECT request_id, a.user_id, top.movie_id, score, rank, EXISTS (
    FROM watches w WHERE w.user_id = a.user_id AND w.movie_id = top.movie_id
        AND watched_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS) AS played
FROM asked a JOIN {sql.ranked(owner="era, user_id")} top USING (era, user_id)"""


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's viewers, recommendations, and recommendations to non-viewers.

    This reveals popularity bias and titles that are never recommended.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.model()
    return evaluation.exposure(
        recommend_users(model), model.matrix.cells, inputs.table("movies")
    )


CATALOGUE_EXPOSURE_SQL = f"""
WITH {sql.ALL_USER_SCORES}, {sql.MOVIE_STATS},
offers AS (FROM {sql.ranked()} LEFT JOIN cells USING (user_id, movie_id))
SELECT movie_id, movie_id IN (SELECT movie_id FROM movies) AS listed,
    coalesce(any_value(viewers), 0) AS viewers,
    count(rank) AS recommended_to, count(rank) - count(plays) AS new_to
FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM cells)
LEFT JOIN audiences USING (movie_id) LEFT JOIN offers USING (movie_id) GROUP BY 1"""


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For four feature counts, how many movies share a bucket and how many cells that merges.

    It gives the price of a feature count without training anything.
    """
    return diagnostics.build_collision_report(
        Inputs(spark, data_dir).cells(), _REPORTED_FEATURE_COUNTS
    )


HASH_COLLISION_REPORT_SQL = " UNION ALL ".join(f"""(
WITH {sql.cells()}, placed AS {sql.buckets("cells", count)},
loads AS (SELECT count(*) AS n FROM placed GROUP BY bucket)
SELECT {count} AS feature_count, coalesce(sum(n), 0)::BIGINT AS movie_count,
    count(*) AS used_buckets, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_movies,
    coalesce(max(n), 0) AS largest_bucket,
    (SELECT count(*) - count(DISTINCT (user_id, bucket)) FROM cells JOIN placed USING (movie_id))
        AS merged_cells
FROM loads)""" for count in _REPORTED_FEATURE_COUNTS)


def hashing_effect_on_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requesting user's neighbours with and without feature hashing.

    A false neighbour is a user who is similar only because of a hash collision.
    """
    inputs = Inputs(spark, data_dir)
    return diagnostics.measure_hashing_effect(inputs.model(), inputs.requested_users())


HASHING_EFFECT_ON_NEIGHBOURS_SQL = f"""
WITH {sql.model()}, {sql.cosines(sql.REQUESTING_USERS)}, {sql.MOVIE_STATS},
raw_features AS (
    SELECT user_id, movie_id AS bucket, plays * ln((m + 1) / (viewers + 1)) AS weight
    FROM cells JOIN audiences USING (movie_id), corpus),
raw_units AS {sql.l2_normalize("raw_features", "user_id")},
{sql.cosines(sql.REQUESTING_USERS, "raw_units", "raw_cosines")},
compared AS (
    SELECT user_id, a.cosine AS hashed, b.cosine AS raw
    FROM cosines a FULL JOIN raw_cosines b USING (user_id, neighbour_id))
SELECT user_id, count(hashed) AS hashed_neighbours, count(raw) AS raw_neighbours,
    count(hashed) FILTER (raw IS NULL) AS false_neighbours,
    coalesce(sum(hashed), 0) AS hashed_cosine_sum, coalesce(sum(raw), 0) AS raw_cosine_sum
FROM {sql.REQUESTING_USERS} SEMI JOIN cells USING (user_id) LEFT JOIN compared USING (user_id)
GROUP BY 1"""


def idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's monthly IDF alongside the previous month's value.

    Large drift indicates that the model needs retraining.
    """
    return diagnostics.compute_monthly_idf(
        Inputs(spark, data_dir).table("watches"), DEFAULT_FEATURE_COUNT
    )


IDF_DRIFT_SQL = f"""
WITH held AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(watched_at))) AS first_day,
        user_id, bucket
    FROM {sql.TIMESTAMPED_WATCHES} JOIN {sql.buckets(sql.TIMESTAMPED_WATCHES)} USING (movie_id)),
users AS (SELECT first_day, count(DISTINCT user_id) AS m FROM held GROUP BY ALL),
df AS (SELECT first_day, bucket, count(*) AS doc_freq FROM held GROUP BY ALL)
SELECT strftime(df.first_day, '%Y-%m') AS watch_month, df.bucket, df.doc_freq,
    ln((users.m + 1) / (df.doc_freq + 1)) AS idf,
    ln((old_users.m + 1) / (coalesce(old_df.doc_freq, 0) + 1)) AS previous_idf
FROM df JOIN users USING (first_day)
LEFT JOIN users old_users ON old_users.first_day = df.first_day - INTERVAL 1 MONTH
LEFT JOIN df old_df ON old_df.first_day = old_users.first_day AND old_df.bucket = df.bucket"""
