"""Tests for limiting Arrow batch size and aligning batches to group boundaries."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkin.llm.frames import (
    BATCH_BYTES_SETTING,
    use_small_batches,
    align_batches_to_groups,
)
from reelkin.llm.words import CHUNK_BYTES


def test_arrow_batches_do_not_exceed_chunk_size(spark):
    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(0, 1000, 1, 1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"size": [len(batch)]}) for batch in batches),
        "size long",
    )
    sizes = [row.size for row in batch_sizes_df.collect()]
    assert sum(sizes) == 1000
    assert max(sizes) * 10_000 <= CHUNK_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 10])
def test_groups_are_not_split_across_batches(batch_rows):
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4]
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    aligned_keys = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert sum(aligned_keys, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in aligned_keys) == len(set(keys))
