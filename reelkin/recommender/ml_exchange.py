"""Conversions to and from Spark ML vectors and coordinate matrices."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.ml_vectors import (
    is_valid_vector,
    nonzero_entries,
    sparse_vector_struct,
)
from reelkin.operators.vectors import Vectors
from reelkin.recommender.features import build_feature_vectors
from reelkin.recommender.matrix import CELL_COLUMNS, WatchedMatrix
from reelkin.recommender.model import Model
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.sources.scratch import materialize_with_metrics

COORDINATES_SCHEMA = "i bigint, j bigint, value double"
ML_FEATURES_SCHEMA = (
    StructType()
    .add("user_id", "long")
    .add("tf", VectorUDT())
    .add("features", VectorUDT())
)


def vectors_to_entries(
    vectors: DataFrame, id_col: str = "user_id", vector_col: str = "features"
) -> DataFrame:
    """Explode sparse or dense vectors into ``(id_col, feature_index, weight)``, skipping zeros.

    ``vector_col`` is an ML vector or a struct with the same schema. Malformed vectors are dropped.
    """
    is_ml_vector = isinstance(vectors.schema[vector_col].dataType, VectorUDT)
    vector = F.unwrap_udt(vector_col) if is_ml_vector else F.col(vector_col)
    entries = F.inline(nonzero_entries(vector)).alias("feature_index", "weight")
    return vectors.filter(is_valid_vector(vector)).select(id_col, entries)


def unit_vectors(
    vectors: DataFrame, id_col: str = "user_id", vector_col: str = "features"
) -> Vectors:
    """Normalize vectors to unit length, dropping malformed and zero vectors."""
    entries, metrics = materialize_with_metrics(
        vectors_to_entries(vectors, id_col, vector_col),
        dimension=F.approx_count_distinct("feature_index"),
    )
    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    max_abs_weight = F.max(F.abs("weight")).over(Window.partitionBy(id_col))
    scaled = entries.withColumn("weight", F.col("weight") / max_abs_weight)
    return Vectors.pack(scaled, metrics["dimension"], unit=True)


def export_features(features: DataFrame, feature_count: int, path: str) -> DataFrame:
    """Write each user's ``tf`` and TF-IDF ``features``, and read them back as sparse ML vectors."""
    vector_structs = build_feature_vectors(features, feature_count).select(
        "user_id",
        sparse_vector_struct("vector_size", "buckets", "tfs").alias("tf"),
        sparse_vector_struct("vector_size", "buckets", "weights").alias("features"),
    )
    store_parquet(vector_structs, path)
    return read_parquet(features.sparkSession, path, ML_FEATURES_SCHEMA)


def write_coordinates(entries: DataFrame, path: str) -> DataFrame:
    """Write ``(user_id, movie_id, weight)`` as coordinate matrix entries, without aggregating."""
    return store_parquet(
        entries.select(CELL_COLUMNS).toDF("i", "j", "value"), path, COORDINATES_SCHEMA
    )


def matrix_from_coordinates(entries: DataFrame) -> WatchedMatrix:
    """Build a matrix from ``(i, j, value)`` entries, dropping nulls and summing duplicate cells."""
    cells = entries.select("i", "j", "value").dropna().groupBy("i", "j").sum("value")
    return WatchedMatrix.from_cells(cells.toDF(*CELL_COLUMNS))


def model_from_coordinates(entries: DataFrame, feature_count: int) -> Model:
    """Train a model on coordinate matrix entries."""
    return Model.from_matrix(matrix_from_coordinates(entries), feature_count)
