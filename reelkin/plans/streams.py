"""Queries that run each streaming job to completion by replaying its stored input."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import Inputs
from reelkin.sources.scratch import new_scratch_path
from reelkin.streaming.baskets import RecentBaskets, SessionBaskets
from reelkin.streaming.follow_ups import FollowUps, union_events
from reelkin.streaming.ingest import LogIngestion
from reelkin.streaming.model import MatrixUpkeep, ModelRefresh
from reelkin.streaming.replay import backfill, replay_table
from reelkin.streaming.serving import BasketScoring, RequestAnswering
from reelkin.streaming.trending import TrendingChart


def stream_ingest_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of log lines and append the typed user-movie pairs.

    Each line is written exactly once, to the output or to quarantine. Malformed lines never
    fail the job.
    """
    job = LogIngestion(spark, new_scratch_path(spark, "log-ingestion"))
    return backfill(job, data_dir, "watch_lines")


STREAM_INGEST_WATCH_LOG_SQL = f"""
WITH {sql.PARSED_LINES} SELECT line_id, user_id, movie_id FROM valid_lines"""


def stream_watched_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the play count and latest watch time per user and movie from the watch stream.

    Events are deduplicated, so one redelivered by the collector counts as a single play.
    """
    job = MatrixUpkeep(spark, new_scratch_path(spark, "matrix-upkeep"))
    return backfill(job, data_dir, "watches")


STREAM_WATCHED_MATRIX_SQL = f"""
SELECT user_id, movie_id, count(DISTINCT watch_id) AS plays, max(watched_at) AS last_watched_at
FROM {sql.VALID_WATCHES} GROUP BY ALL"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDF published after the last micro-batch of the watch stream.

    The IDF matches batch training after every micro-batch, so the features never go stale.
    """
    job = ModelRefresh(spark, new_scratch_path(spark, "model-refresh"))
    return backfill(job, data_dir, "watches")


STREAM_MODEL_REFRESH_SQL = f"""
WITH {sql.model()}
SELECT bucket, sum(tf)::BIGINT AS total_tf, count(*) AS doc_freq, m AS user_count,
    ln((m + 1) / (count(*) + 1)) AS idf
FROM features, corpus GROUP BY bucket, m"""


def stream_recommend_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of new baskets and append their recommendations.

    The saved model is read-only, so results do not depend on when a basket arrives.
    """
    model_dir = Inputs(spark, data_dir).model_folder()
    job = BasketScoring(spark, new_scratch_path(spark, "basket-scoring"), model_dir)
    return backfill(job, data_dir, "new_baskets")


STREAM_RECOMMEND_BASKETS_SQL = (
    f"WITH {sql.BASKET_SCORES} FROM {sql.ranked(owner='basket_id')}"
)


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a serving table of recommendations for each user's latest request in the stream.

    An out-of-order request cannot overwrite the result of a newer one.
    """
    model_dir = Inputs(spark, data_dir).model_folder()
    job = RequestAnswering(
        spark, new_scratch_path(spark, "request-answering"), model_dir
    )
    return backfill(job, data_dir, "rec_requests")


STREAM_ANSWER_REQUESTS_SQL = f"""
WITH {sql.REQUESTING_USER_SCORES},
latest AS (
    FROM rec_requests QUALIFY
        row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT user_id, movie_id, request_id, score, rank
FROM latest JOIN {sql.ranked(k=None)} USING (user_id) WHERE rank <= coalesce(max_count, 5)"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by distinct viewers per seven-day sliding window.

    A window starts every midnight, and late data updates earlier windows. The rankings provide
    current recommendations for new users.
    """
    job = TrendingChart(spark, new_scratch_path(spark, "trending"))
    return backfill(job, data_dir, "watches")


STREAM_TRENDING_MOVIES_SQL = f"""
WITH counts AS (
    SELECT to_timestamp((floor(epoch(watched_at) / 86400) - days_back) * 86400) AS window_start,
        movie_id, count(DISTINCT user_id) AS viewers
    FROM {sql.TIMESTAMPED_WATCHES}, range(7) AS week(days_back) GROUP BY ALL)
FROM {sql.ranked("counts", "window_start", "viewers")}"""


def stream_session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the watch stream into per-user sessions, split on gaps of more than two hours.

    A session is a short basket that reflects one mood or one person on a shared account.
    """
    job = SessionBaskets(spark, new_scratch_path(spark, "sessions"))
    return backfill(job, data_dir, "watches")


STREAM_SESSION_BASKETS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(watched_at) - lag(epoch_us(watched_at)) OVER by_time > 7200000000 AS opens
    FROM {sql.TIMESTAMPED_WATCHES} WINDOW by_time AS (PARTITION BY user_id ORDER BY watched_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY watched_at) AS number
    FROM paused)
SELECT user_id, min(watched_at) AS session_start, max(watched_at) AS session_end,
    count(*) AS watch_count, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM numbered GROUP BY user_id, number"""


def stream_recent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's 20 most recent distinct movies from the watch stream.

    Scoring them as a new basket tracks changing preferences without retraining.
    """
    job = RecentBaskets(spark, new_scratch_path(spark, "recent"))
    return backfill(job, data_dir, "watches")


STREAM_RECENT_BASKETS_SQL = f"""
SELECT user_id, movie_id, max(watched_at) AS last_watched_at,
    (row_number() OVER (PARTITION BY user_id ORDER BY max(watched_at) DESC, movie_id))::INT
        AS recency
FROM {sql.TIMESTAMPED_WATCHES} GROUP BY user_id, movie_id QUALIFY recency <= 20"""


def stream_request_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's play count and first play in the hour after each request.

    This is the online metric for whether recommendations lead to viewing.
    """
    events_df = union_events(
        replay_table(spark, data_dir, "rec_requests"),
        replay_table(spark, data_dir, "watches"),
    )
    return FollowUps(spark, new_scratch_path(spark, "follow-ups")).catch_up(events_df)


STREAM_REQUEST_FOLLOW_UPS_SQL = f"""
SELECT request_id, count(DISTINCT watch_id) AS plays, min(watched_at) AS first_watched_at,
    first(movie_id ORDER BY watched_at, movie_id) AS first_movie_id
FROM rec_requests r LEFT JOIN {sql.TIMESTAMPED_WATCHES} w ON w.user_id = r.user_id
    AND epoch_us(watched_at) - epoch_us(requested_at) BETWEEN 0 AND 3600000000
GROUP BY 1"""
