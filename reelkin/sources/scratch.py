"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on executors, so losing one costs only the tasks it was running.
"""

import gc
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelkin.sources.parquet import read_parquet


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory. Only local mode falls back to a temp directory if unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="reelkin-")
    checkpoint_dir = sc.getCheckpointDir()
    if (
        not checkpoint_dir
        or urlparse(scratch_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_parquet(
    frame: DataFrame, prefix: str, *partition_by: str
) -> DataFrame:
    """Materialize a DataFrame as Parquet so that downstream reads benefit from column pruning."""
    path = new_scratch_path(frame.sparkSession, prefix)
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return read_parquet(frame.sparkSession, path, frame.schema)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, keep: Column | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass.

    ``keep`` filters the materialized rows, but the metrics cover all input rows. They are computed
    in the job's final stage, where Spark does not double-count retried tasks. An aggregate over
    no rows is reported as 0.
    """
    observation = Observation()
    observed_df = frame.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    materialized_df = materialize(
        observed_df if keep is None else observed_df.filter(keep)
    )
    metric_values = observation.get
    return materialized_df, {name: metric_values.get(name) or 0 for name in metrics}


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files and checkpoints that are no longer referenced.

    Spark only detects them during driver garbage collection, which is rare on a mostly idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()
