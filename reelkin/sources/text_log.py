"""Ingestion of the raw viewing log: headerless text with a user ID and a movie ID on each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.log_lines import validation_error, parse_ids
from reelkin.sources import files
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.sources.scratch import materialize

PAIRS_SCHEMA = "user_id bigint, movie_id bigint"
QUARANTINE_SCHEMA = "file_name string, line string, reason string"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is not a valid pair of IDs."""


def read_lines(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read a text file, directory or glob pattern as ``(file_name, line)`` rows."""
    raw_df = (
        spark.read.text(path, recursiveFileLookup=True)
        if files.exists(spark, path)
        else None
    )
    if raw_df is None or not raw_df.inputFiles():
        raise FileNotFoundError(f"no viewing log at {path}")
    lines = raw_df.select("_metadata.file_path", "value").toDF("file_name", "line")
    return lines if partitions is None else lines.repartition(partitions)


def write_lines(lines: DataFrame, output_path: str) -> None:
    """Write the ``line`` column as text files to a new directory."""
    lines.select("line").write.text(output_path)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``movie_id`` for valid lines and a ``reason`` for malformed ones."""
    user_id, movie_id = parse_ids("line")
    return lines.withColumns(
        {"reason": validation_error("line"), "user_id": user_id, "movie_id": movie_id}
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not a valid pair of IDs, unchanged, each with its ``reason``."""
    return (
        parse_lines(lines)
        .filter(F.col("reason").isNotNull())
        .drop("user_id", "movie_id")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and set ``outcome`` to "pairs" or "quarantine".

    ``file_name`` and ``line`` are retained only for malformed lines.
    """
    is_malformed = F.col("reason").isNotNull()
    source_cols = {
        name: F.when(is_malformed, F.col(name)) for name in ("file_name", "line")
    }
    outcome = F.when(is_malformed, "quarantine").otherwise("pairs")
    return parse_lines(lines).withColumns({**source_cols, "outcome": outcome})


def raise_on_malformed_lines(malformed_lines: DataFrame) -> None:
    """Raise a :class:`MalformedLineError` quoting one of the malformed lines, if there are any."""
    if row := malformed_lines.first():
        raise MalformedLineError(
            f"bad line ({row.reason}) in {row.file_name}: {row.line!r}"
        )


def write_parsed_log(
    lines: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Write all lines to a table partitioned by ``outcome`` in one pass and return the valid pairs.

    Strict mode validates before writing, so existing output is preserved if validation fails.
    """
    if strict:
        raise_on_malformed_lines(find_malformed_lines(lines))
    classified_lines = classify_lines(lines)
    classified_lines.write.parquet(output_path, "overwrite", partitionBy="outcome")
    saved_df = read_parquet(lines.sparkSession, output_path, classified_lines.schema)
    return saved_df.filter(F.col("outcome") == "pairs").select("user_id", "movie_id")


def count_log_pairs(
    lines: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Count valid lines per pair in one pass and return ``(user_id, movie_id, weight)``.

    The table at ``quarantine_path`` is overwritten with the malformed lines. In strict mode, any
    malformed line raises an error instead.
    """
    weight = F.count("*").cast("double").alias("weight")
    is_malformed = F.col("outcome") == "quarantine"
    # Count duplicate malformed lines per partition to bound the per-row fan-out of the explode.
    classified_lines = classify_lines(lines).withColumn(
        "task", F.when(is_malformed, F.spark_partition_id())
    )
    counts = materialize(classified_lines.groupBy(classified_lines.columns).agg(weight))
    if strict:
        raise_on_malformed_lines(counts.filter(is_malformed))
    occurrences = F.explode(F.sequence(F.lit(1), F.col("weight").cast("int")))
    store_parquet(
        counts.filter(is_malformed).select("*", occurrences),
        quarantine_path,
        QUARANTINE_SCHEMA,
    )
    return counts.filter(~is_malformed).select("user_id", "movie_id", "weight")
