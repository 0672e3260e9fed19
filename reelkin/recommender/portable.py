"""Model export in native Spark ML formats, which any Spark job can load without this library.

A published model contains ``hashing`` (a ``HashingTF`` from ``movie_ids`` to ``rawFeatures``),
``idf`` (an ``IDFModel`` from ``rawFeatures`` to ``features``), ``features`` (one Parquet row per
user with those three columns) and ``matrix`` (Parquet entries ``i, j, value``).
"""

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.recommender.matrix import group_baskets
from reelkin.recommender.ml_exchange import write_coordinates
from reelkin.recommender.store import ModelError
from reelkin.session import run_concurrently
from reelkin.sources import files
from reelkin.sources.scratch import materialize

ARTIFACTS = ("matrix", "hashing", "idf", "features")


def publish_portable_model(
    cells: DataFrame, model_dir: str, feature_count: int = DEFAULT_FEATURE_COUNT
) -> None:
    """Train on matrix cells and write all four artifacts, overwriting any existing ones."""
    spark = cells.sparkSession
    cells = write_coordinates(cells, f"{model_dir}/matrix").toDF(
        "user_id", "movie_id", "weight"
    )
    hashing_tf = HashingTF(
        numFeatures=feature_count, inputCol="movie_ids", outputCol="rawFeatures"
    )
    tf = materialize(hashing_tf.transform(group_baskets(cells).drop("basket_size")))
    # Spark cannot fit IDF on empty input. One dummy row with every bucket gives the same zero weights.
    all_buckets = array_to_vector(F.array_repeat(F.lit(1.0), feature_count)).alias(
        "rawFeatures"
    )
    training_data = spark.range(1).select(all_buckets) if tf.isEmpty() else tf
    idf = IDF(inputCol="rawFeatures", outputCol="features").fit(training_data)
    run_concurrently(
        spark,
        lambda: hashing_tf.write().overwrite().save(f"{model_dir}/hashing"),
        lambda: idf.write().overwrite().save(f"{model_dir}/idf"),
        lambda: idf.transform(tf).write.parquet(f"{model_dir}/features", "overwrite"),
    )


def load_encoders(spark: SparkSession, model_dir: str) -> tuple[HashingTF, IDFModel]:
    """Load the ``HashingTF`` and ``IDFModel``. Raises :class:`ModelError` for a missing artifact."""
    for name in ARTIFACTS:
        if not files.exists(spark, f"{model_dir}/{name}/[!_.]*"):
            raise ModelError(f"artifact '{name}' is missing from {model_dir}")
    return HashingTF.load(f"{model_dir}/hashing"), IDFModel.load(f"{model_dir}/idf")


def encode_with_portable_model(model_dir: str, baskets: DataFrame) -> DataFrame:
    """Encode baskets as ``(basket_id, vector_size, buckets, tfs, weights)`` with a published model."""
    hashing_tf, idf = load_encoders(baskets.sparkSession, model_dir)
    movie_ids = F.array_compact(F.coalesce("movie_ids", F.array())).cast(
        "array<bigint>"
    )
    encoded = idf.transform(
        hashing_tf.transform(baskets.withColumn("movie_ids", movie_ids))
    )
    counts = F.unwrap_udt("rawFeatures")
    weights = F.unwrap_udt("features")
    return encoded.select(
        "basket_id",
        counts["size"],
        counts["indices"],
        counts["values"],
        weights["values"],
    ).toDF("basket_id", "vector_size", "buckets", "tfs", "weights")
