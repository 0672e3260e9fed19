"""Queries for log ingestion and for training, saving and updating the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import CUTOFF, Inputs
from reelkin.recommender import jobs
from reelkin.recommender.inspection import validate_model, describe_users
from reelkin.recommender.matrix import build_matrix_cells
from reelkin.recommender.store import fit_and_save, load_model
from reelkin.recommender.updates import merge_watches, replace_baskets
from reelkin.settings import Settings
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.text_log import find_malformed_lines


def _text_log_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Build settings for a model that scores at most one user and so needs no movie profiles."""
    log_dir = Inputs(spark, data_dir).log_folder()
    return Settings(log_dir, new_scratch_path(spark, "model"), for_scoring=False)


def ingest_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text log and write the user and movie ids of valid lines to Parquet.

    This saves downstream jobs from reparsing the text. Malformed lines go to a quarantine table.
    """
    return jobs.ingest(
        spark, Inputs(spark, data_dir).log_folder(), new_scratch_path(spark, "ingest")
    )


INGEST_WATCH_LOG_SQL = (
    f"WITH {sql.PARSED_LINES} SELECT user_id, movie_id FROM valid_lines"
)


def validate_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of the text log with their location and rejection reason.

    Use this to fix an export that strict training rejects.
    """
    return find_malformed_lines(Inputs(spark, data_dir).table("watch_lines"))


VALIDATE_WATCH_LOG_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT line_id, file_name, line, reason FROM parsed WHERE reason IS NOT NULL"""


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the text log, save it and return its TF-IDF features.

    All scoring depends on this job. Weights are not normalised, and zero weights are kept.
    """
    return jobs.train(spark, settings=_text_log_settings(spark, data_dir)).features


TRAIN_MODEL_SQL = f"WITH {sql.PARSED_LINES}, {sql.model('valid_lines')} FROM features"


def train_and_recommend_random_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw text log, reload the model and recommend movies for one arbitrary user.

    This serves as an end-to-end smoke test of a deployment.
    """
    recommendations_df = jobs.train_and_score(
        spark, _text_log_settings(spark, data_dir)
    )
    return recommendations_df.select("rank", "user_id", "movie_id", "score")


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a text-log model with one trained on ``watches`` and return per-user totals.

    The totals show that no data from the previous model remains in the directory.
    """
    settings = _text_log_settings(spark, data_dir)
    jobs.train(spark, settings=settings)
    fit_and_save(Inputs(spark, data_dir).cells(), settings.model_folder)
    return describe_users(load_model(spark, settings.model_folder))


RETRAIN_MODEL_SQL = f"""
WITH {sql.model()}
FROM (SELECT user_id, sum(plays)::BIGINT AS watch_count, count(*) AS movie_count
    FROM cells GROUP BY 1)
JOIN (SELECT user_id, count(*) AS bucket_count, sqrt(sum(weight * weight)) AS norm
    FROM features GROUP BY 1) USING (user_id)"""


def validate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a saved model's artifacts are consistent and return one row of totals.

    A model must pass this check before it is deployed.
    """
    return validate_model(load_model(spark, Inputs(spark, data_dir).model_folder()))


CHECK_SAVED_MODEL_SQL = f"""
WITH {sql.model()}
SELECT 10000 AS feature_count, m AS user_count,
    (SELECT count(DISTINCT movie_id) FROM cells) AS movie_count,
    (SELECT count(*) FROM cells) AS matrix_cells,
    (SELECT coalesce(sum(plays), 0)::BIGINT FROM cells) AS watch_count,
    (SELECT count(*) FROM df) AS used_buckets,
    (SELECT count(*) FROM features) AS feature_cells,
    m - (SELECT count(DISTINCT user_id) FROM units) AS zero_vector_users,
    (SELECT coalesce(sum(weight), 0) FROM features) AS weight_sum
FROM corpus"""


def merge_new_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge watches received since the cutoff into a saved model and return its features.

    The incremental update matches a full retrain without rereading the older log.
    """
    watches_df = Inputs(spark, data_dir).table("watches")
    model_dir = new_scratch_path(spark, "model")
    before_cutoff = F.col("received_at") < CUTOFF
    fit_and_save(build_matrix_cells(watches_df.filter(before_cutoff)), model_dir)
    return merge_watches(
        model_dir, watches_df.filter(~before_cutoff), batch=f"since-{CUTOFF:%F}"
    ).features


MERGE_NEW_WATCHES_SQL = f"WITH {sql.model()} FROM features"


def apply_basket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each user's latest basket change to a saved model and return its features.

    A change replaces or deletes the user's basket, which supports corrections and deletion
    requests.
    """
    inputs = Inputs(spark, data_dir)
    return replace_baskets(
        inputs.model_folder(), inputs.table("basket_changes")
    ).features


APPLY_BASKET_CHANGES_SQL = f"""
WITH latest AS (
    FROM basket_changes WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1),
remaining AS (
    SELECT user_id, movie_id FROM {sql.VALID_WATCHES} ANTI JOIN latest USING (user_id)
    UNION ALL
    FROM (SELECT user_id, unnest(movie_ids) AS movie_id FROM latest) WHERE movie_id IS NOT NULL),
{sql.model("remaining")}
FROM features"""
