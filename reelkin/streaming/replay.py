"""Read input tables as streams, from a landing directory or by replaying a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from reelkin.session import round_up_to_core_multiple
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import SCHEMAS, read_table
from reelkin.streaming.job import StreamJob

# Target number of input rows per state store partition.
ROWS_PER_STATE_PARTITION = 20_000_000


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table in ``num_batches`` micro-batches, range-partitioned by its first column."""
    df = read_table(spark, data_dir, table_name)
    landing_dir = new_scratch_path(spark, f"landed-{table_name}")
    files_per_batch = max(1, math.ceil(df.rdd.getNumPartitions() / num_batches))
    df.repartitionByRange(num_batches * files_per_batch, df.columns[0]).write.parquet(
        landing_dir
    )
    return read_stream(spark, landing_dir, table_name, files_per_batch)


def backfill(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    """Run a job over a replayed table, deriving the state partition count from its row count."""
    row_count = read_table(job.spark, data_dir, table_name).count()
    state_partitions = round_up_to_core_multiple(
        job.spark, row_count / ROWS_PER_STATE_PARTITION
    )
    return job.catch_up(replay_table(job.spark, data_dir, table_name), state_partitions)
