"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.llm.words import CHUNK_BYTES, with_memory_release, run_starts

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` unless the session already configures a limit.

    Spark's default is about 30 times larger. Each task holds its batch both off-heap in the JVM and
    in the Python worker, and both copies count against the executor's memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame, transform: BatchTransform, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``transform`` maps batches of ``inputs`` to result batches, with one output row per input row.
    The other columns stay in the JVM, and Spark can still prune them.
    """

    def transform_structs(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in transform(
            pa.RecordBatch.from_struct_array(array) for array in arrays
        ):
            yield batch.to_struct_array()

    output_schema = StructType.fromDDL(schema)
    input_struct = F.struct(*[column.alias(name) for name, column in inputs.items()])
    result = F.arrow_udf(transform_structs, output_schema)(input_struct)
    return df.withColumns({name: result[name] for name in output_schema.names})


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Input must be sorted by numeric ``keys``."""
    pending_group = None
    for batch in with_memory_release(batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        last_group_start = int(run_starts(*[batch[key].to_numpy() for key in keys])[-1])
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending_group = batch.slice(last_group_start)
    if pending_group is not None:
        yield pending_group
