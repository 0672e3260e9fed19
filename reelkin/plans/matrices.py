"""Queries for baskets, the watched matrix and TF-IDF features."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import Inputs
from reelkin.recommender import features, matrix, portable
from reelkin.recommender.ml_exchange import export_features, vectors_to_entries
from reelkin.recommender.store import load_model
from reelkin.sources.scratch import new_scratch_path


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's movie ids into an ascending array, with one element per play.

    This is the input format for tools that treat a user as a document.
    """
    return matrix.group_baskets(Inputs(spark, data_dir).cells())


USER_BASKETS_SQL = f"""
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS basket_size
FROM {sql.VALID_WATCHES} GROUP BY 1"""


def basket_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode new baskets into one matrix entry of weight 1 per movie occurrence.

    This lets baskets be hashed and weighted the same way as watches.
    """
    return matrix.explode_baskets(Inputs(spark, data_dir).table("new_baskets"))


BASKET_MATRIX_ENTRIES_SQL = """
FROM (SELECT basket_id, unnest(movie_ids) AS movie_id, 1::DOUBLE AS weight FROM new_baskets)
WHERE movie_id IS NOT NULL"""


def store_watched_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write play counts per user and movie to Parquet and read them back.

    The cells keep raw movie ids because scores are aggregated over them.
    """
    output_dir = new_scratch_path(spark, "matrix")
    matrix.write_matrix(Inputs(spark, data_dir).cells(), output_dir)
    return matrix.read_matrix(spark, output_dir)


STORE_WATCHED_MATRIX_SQL = f"""
SELECT user_id, movie_id, count(*)::DOUBLE AS weight FROM {sql.VALID_WATCHES} GROUP BY ALL"""


def transpose_watched_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's user ids in ascending order, with a parallel array of play counts.

    Intended for consumers that look up the matrix by movie.
    """
    return matrix.transpose(Inputs(spark, data_dir).cells())


TRANSPOSE_WATCHED_MATRIX_SQL = f"""
WITH {sql.cells()}
SELECT movie_id, list(user_id ORDER BY user_id) AS user_ids, list(plays ORDER BY user_id) AS weights
FROM cells GROUP BY 1"""


def watched_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions implied by the maximum ids and the actual user, movie and cell counts.

    The difference shows how much space a layout indexed by id would waste.
    """
    return matrix.compute_matrix_shape(Inputs(spark, data_dir).cells())


WATCHED_MATRIX_SHAPE_SQL = f"""
WITH {sql.cells()}
SELECT TRY_CAST(max(user_id)::HUGEINT + 1 AS BIGINT) AS num_rows,
    TRY_CAST(max(movie_id)::HUGEINT + 1 AS BIGINT) AS num_cols,
    count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
    coalesce(sum(plays), 0)::BIGINT AS entry_count, count(*) AS cell_count
FROM cells"""


def vector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the imported user vectors into one row per non-zero value.

    Sparse and dense vectors produce the same output. Malformed vectors are skipped.
    """
    return vectors_to_entries(Inputs(spark, data_dir).table("user_vectors"))


VECTOR_ENTRIES_SQL = f"WITH {sql.VECTOR_ENTRIES} FROM entries"


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten existing users uniformly with a fixed seed, regardless of their activity.

    This gives a reproducible sample for reviewing recommendations manually.
    """
    watches_df = matrix.filter_valid_watches(Inputs(spark, data_dir).table("watches"))
    return matrix.draw_users(watches_df, count=10, seed=42)


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watches per user and hash bucket.

    Feature hashing keeps the model's dimensionality fixed regardless of the number of movies.
    """
    return Inputs(spark, data_dir).term_frequencies()


HASHED_TERM_FREQUENCIES_SQL = f"WITH {sql.model()} FROM tf"


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the IDF for all buckets, including unused ones, write it to Parquet and read it back.

    IDF weighting makes a rare movie contribute more to similarity than a popular one.
    """
    idf = features.Idf.fit(
        Inputs(spark, data_dir).term_frequencies(), DEFAULT_FEATURE_COUNT
    )
    return idf.store(new_scratch_path(spark, "idf")).drop("feature_count")


FIT_IDF_SQL = f"""
WITH {sql.model()}
SELECT bucket, held AS doc_freq, m AS user_count, ln((m + 1) / (held + 1)) AS idf
FROM (SELECT bucket, coalesce(doc_freq, 0) AS held
    FROM (SELECT range::INT AS bucket FROM range(10000)) LEFT JOIN df USING (bucket)), corpus"""


def unit_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with each user's L2 norm and normalised weights.

    After normalisation, cosine similarity reduces to a dot product.
    """
    _, features_df = Inputs(spark, data_dir).features()
    return features.with_unit_weights(features_df.drop("tf"))


UNIT_USER_FEATURES_SQL = f"""
WITH {sql.model()}
SELECT *, CASE WHEN norm > 0 THEN weight / norm ELSE 0 END AS unit_weight
FROM (SELECT user_id, bucket, weight,
    sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS norm FROM features)"""


def store_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's feature vector to Parquet and read it back.

    Buckets, term frequencies and weights are stored as parallel arrays, so a serving system
    can fetch a whole profile in one row.
    """
    idf, features_df = Inputs(spark, data_dir).features()
    output_dir = new_scratch_path(spark, "vectors")
    features.write_features(features_df, idf.feature_count, output_dir)
    return features.read_features(spark, output_dir)


STORE_FEATURE_VECTORS_SQL = f"""
WITH {sql.model()}
SELECT user_id, 10000 AS vector_size, list(bucket ORDER BY bucket) AS buckets,
    list(tf ORDER BY bucket) AS tfs, list(weight ORDER BY bucket) AS weights
FROM features GROUP BY 1"""


def export_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features as Spark ML vectors, reload them and return their entries.

    The exported vectors can be used as input to any Spark ML estimator.
    """
    idf, features_df = Inputs(spark, data_dir).features()
    ml_df = export_features(
        features_df, idf.feature_count, new_scratch_path(spark, "ml-features")
    )
    return vectors_to_entries(ml_df)


EXPORT_ML_FEATURES_SQL = f"""
WITH {sql.model()} SELECT user_id, bucket AS feature_index, weight FROM units"""


def export_portable_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a model in Spark ML formats and use it to encode new baskets as sparse vectors.

    This shows that a job without this library gets the same features from the exported model.
    """
    inputs = Inputs(spark, data_dir)
    model_dir = new_scratch_path(spark, "portable-model")
    portable.publish_portable_model(inputs.cells(), model_dir)
    return portable.encode_with_portable_model(model_dir, inputs.table("new_baskets"))


EXPORT_PORTABLE_MODEL_SQL = f"""
WITH {sql.BASKET_SCORES},
lists AS (
    SELECT basket_id, list(bucket ORDER BY bucket) AS buckets,
        list(tf::DOUBLE ORDER BY bucket) AS tfs, list(weight ORDER BY bucket) AS weights
    FROM basket_features GROUP BY 1)
SELECT basket_id, 10000 AS vector_size, coalesce(buckets, []) AS buckets,
    coalesce(tfs, []) AS tfs, coalesce(weights, []) AS weights
FROM new_baskets LEFT JOIN lists USING (basket_id)"""


def encode_new_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new baskets in a saved model's feature space without refitting the model.

    Buckets not seen during training get the maximum IDF.
    """
    inputs = Inputs(spark, data_dir)
    model = load_model(spark, inputs.model_folder(for_scoring=False))
    return model.encode(inputs.table("new_baskets"))


ENCODE_NEW_BASKETS_SQL = f"WITH {sql.BASKET_SCORES} FROM basket_features"
