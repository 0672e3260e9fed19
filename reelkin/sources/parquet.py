"""Read and write Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.sources import files


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table, resolving columns by name. Fail fast if the path does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.schema(schema).parquet(path)


def store_parquet(df: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    target_schema = StructType.fromDDL(schema) if schema else df.schema
    df.to(target_schema).write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, target_schema)
