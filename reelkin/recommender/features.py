"""Hashed TF-IDF features, treating each basket as a document and its movies as terms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT, hash_bucket
from reelkin.functions.terms import smoothed_idf
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.vectors import Vectors
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.sources.scratch import materialize, materialize_with_metrics

IDF_SCHEMA = (
    "bucket int, doc_freq bigint, user_count bigint, idf double, feature_count int"
)
VECTORS_SCHEMA = "user_id bigint, vector_size int, buckets array<int>, tfs array<bigint>, weights array<double>"


def term_frequencies(
    entries: DataFrame,
    feature_count: int = DEFAULT_FEATURE_COUNT,
    id_col: str = "user_id",
) -> DataFrame:
    """Aggregate ``(id_col, movie_id, weight)`` to ``(id_col, bucket, tf)``, summing hash collisions."""
    return entries.groupBy(
        id_col, hash_bucket("movie_id", feature_count).alias("bucket")
    ).agg(F.sum("weight").cast("long").alias("tf"))


def join_by_bucket(
    df: DataFrame, bucket_lookup: DataFrame, feature_count: int
) -> DataFrame:
    """Left-join a lookup table that has at most one row per bucket."""
    return df.join(broadcast_if_small(bucket_lookup, feature_count), "bucket", "left")


@dataclass(frozen=True)
class Idf:
    """Fitted inverse document frequencies: ``(bucket, doc_freq, idf)`` for each bucket in use."""

    feature_count: int
    user_count: int
    used_buckets: int
    buckets: DataFrame

    @classmethod
    def fit(cls, tf: DataFrame, feature_count: int) -> "Idf":
        """Fit the IDF, computing document frequencies and the user count in one pass over ``tf``."""
        is_user_row = F.isnull("bucket")
        doc_freqs, metrics = materialize_with_metrics(
            tf.groupingSets([["bucket"], ["user_id"]], "bucket", "user_id")
            .agg(F.count("*").alias("doc_freq"))
            .drop("user_id"),
            keep=~is_user_row,
            user_count=F.count_if(is_user_row),
            used_buckets=F.count("bucket"),
        )
        idf = smoothed_idf(metrics["user_count"], F.col("doc_freq"))
        return cls(feature_count, **metrics, buckets=doc_freqs.withColumn("idf", idf))

    def weigh(self, tf: DataFrame) -> DataFrame:
        """Add ``weight = tf * idf``. Buckets unseen in training get the maximum possible IDF."""
        return self._look_up(tf).select(
            *tf.columns, (F.col("tf") * F.col("idf")).alias("weight")
        )

    def unit_vectors(
        self, features: DataFrame, id_col: str = "user_id", path: str | None = None
    ) -> Vectors:
        """Pack weighted features into unit vectors, whose dot products are cosine similarities."""
        entries = features.select(id_col, "bucket", "weight")
        return Vectors.pack(entries, self.used_buckets, unit=True, path=path)

    def store(self, path: str) -> DataFrame:
        """Overwrite ``path`` with one row per bucket, used or not, and return the stored table."""
        all_buckets = self.buckets.sparkSession.range(self.feature_count).select(
            F.col("id").cast("int").alias("bucket"),
            F.lit(self.user_count).alias("user_count"),
            F.lit(self.feature_count).alias("feature_count"),
        )
        return store_parquet(self._look_up(all_buckets), path, IDF_SCHEMA)

    def _look_up(self, df: DataFrame) -> DataFrame:
        default_idf = smoothed_idf(self.user_count, 0)
        return join_by_bucket(df, self.buckets, self.feature_count).withColumns(
            {
                "doc_freq": F.zeroifnull("doc_freq"),
                "idf": F.coalesce("idf", default_idf),
            }
        )


def fit_features(tf: DataFrame, feature_count: int) -> tuple[Idf, DataFrame]:
    """Return the IDF fitted on ``tf`` and the weighted ``(user_id, bucket, tf, weight)`` features."""
    tf = materialize(tf)
    idf = Idf.fit(tf, feature_count)
    return idf, idf.weigh(tf)


def with_unit_weights(features: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Add each vector's L2 ``norm`` and normalized ``unit_weight``, which is 0 for zero vectors.

    Each window partition holds at most one row per bucket.
    """
    weight = F.col("weight")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))
    unit_weight = F.zeroifnull(F.try_divide("weight", "norm"))
    return features.withColumn("norm", norm).withColumn("unit_weight", unit_weight)


def build_feature_vectors(features: DataFrame, feature_count: int) -> DataFrame:
    """Return one row per user with parallel arrays of buckets, term frequencies and weights."""
    sorted_cells = F.sort_array(F.collect_list(F.struct("bucket", "tf", "weight")))
    return (
        features.groupBy("user_id")
        .agg(sorted_cells.alias("cells"))
        .select(
            "user_id",
            F.lit(feature_count).alias("vector_size"),
            F.col("cells.bucket").alias("buckets"),
            F.col("cells.tf").alias("tfs"),
            F.col("cells.weight").alias("weights"),
        )
    )


def write_features(features: DataFrame, feature_count: int, path: str) -> None:
    """Write features as one row of sparse vectors per user, overwriting any existing output."""
    store_parquet(build_feature_vectors(features, feature_count), path, VECTORS_SCHEMA)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the features written by :func:`write_features`. Fails if the path is missing."""
    return read_parquet(spark, path, VECTORS_SCHEMA)
