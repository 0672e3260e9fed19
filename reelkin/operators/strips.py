"""Build tiles across many blocks by rereading stored blocks instead of replicating them.

Shuffling each block to all of its tiles uses disk space proportional to the product of the two
sides. Here each block is stored once, as a single row. A task holds one left block in memory while
Spark streams a strip of a few right blocks through it, so disk and memory usage are independent of
the number of tiles.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.functions.hashing import hash_shard
from reelkin.operators import grid
from reelkin.operators.blocks import with_memory_release, spans
from reelkin.operators.grid import block_count, triangle_block_count
from reelkin.operators.tiles import (
    ColumnBatches,
    Merger,
    Reducer,
    TileRules,
    Tile,
    get_score_lower_bounds,
    to_result_batches,
    merge_vector_parts,
)
from reelkin.operators.vectors import Vectors
from reelkin.session import round_up_to_core_multiple, set_default_batch_size
from reelkin.sources.scratch import materialize

# Maximum number of right blocks streamed through one task.
STRIP_BLOCKS = 16
# Approximate number of right blocks built per task, so that few blocks are only partly filled.
CUT_BLOCKS = 4


def reduce_strips(
    strips_df: DataFrame,
    rules: TileRules,
    reducer: Reducer,
    merger: Merger | None,
    schema: StructType,
) -> DataFrame:
    """Reduce each tile and, if a ``merger`` is given, merge the results within each strip.

    The input comes from :func:`build_rectangular_tiles` or :func:`build_triangular_tiles`.
    """
    arrow_schema = to_arrow_schema(schema)

    def reduce_strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        first_row = next(rows, None)
        if first_row is None:
            return
        left = _deserialize_table(first_row["left"])
        pairs = _deserialize_table(first_row["pairs"]) if rules.listed else None
        lower_bounds = get_score_lower_bounds(left)

        def reduce_tiles() -> ColumnBatches:
            for row in chain([first_row], rows):
                right = (
                    _deserialize_table(row["right"]) if row["right"].is_valid else left
                )
                tile_pairs = (
                    _filter_pairs_by_partner(pairs, right) if rules.listed else None
                )
                if rules.listed != "only":
                    yield from reducer(
                        Tile(left, right, tile_pairs, rules, lower_bounds)
                    )
                elif len(
                    matched_left := left.filter(pc.is_in(left["id"], tile_pairs["id"]))
                ):
                    yield from reducer(Tile(matched_left, right, tile_pairs, rules))

        results = (
            merger(reduce_tiles(), left, lower_bounds) if merger else reduce_tiles()
        )
        yield from to_result_batches(results, arrow_schema)

    set_default_batch_size(strips_df.sparkSession)
    # All rows in a partition share the same left block, so send it to Python only in the first row.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    first_row_cols = [
        F.when(is_first_row, F.col(name)).alias(name) for name in ("left", "pairs")
    ]
    input_df = strips_df.select(*first_row_cols, "right")
    return input_df.mapInArrow(
        lambda batches: with_memory_release(reduce_strip(batches)), schema
    )


def build_rectangular_tiles(
    left: Vectors, right: Vectors, pairs: DataFrame | None
) -> DataFrame:
    """Return one row per (left block, right block), with listed pairs stored on the left block."""
    block_counts = block_count(left), block_count(right)
    left_df = (
        _stored(left, block_counts[0])
        if pairs is None
        else _build_blocks_with_pairs(left, block_counts[0], pairs)
    )
    right_df = (
        _split_into_blocks(right, block_counts[1])
        if right.parts == 1
        else _stored(right, block_counts[1])
    )
    return _cross_join_blocks(left_df, right_df, *block_counts)


def build_triangular_tiles(
    vectors: Vectors, distances: range | None = None
) -> DataFrame:
    """Return one row per unordered pair of blocks. Diagonal tiles have a null right side.

    Blocks are arranged in a ring, and each is paired with those up to halfway ahead of it,
    optionally restricted to the given ``distances``.
    """
    num_blocks = triangle_block_count(vectors)
    blocks_df = _stored(vectors, num_blocks)
    distance = F.pmod(F.col("right_block") - F.col("left_block"), F.lit(num_blocks))
    is_opposite = (2 * distance == num_blocks) & (
        F.col("left_block") < F.col("right_block")
    )
    join_condition = (2 * distance < num_blocks) | is_opposite
    if distances is not None:
        join_condition &= distance.between(distances.start, distances.stop - 1)
    tiles_df = _cross_join_blocks(blocks_df, blocks_df, num_blocks, num_blocks).where(
        join_condition
    )
    return tiles_df.withColumn("right", F.when(distance > 0, F.col("right")))


def _cross_join_blocks(
    left: DataFrame, right: DataFrame, left_count: int, right_count: int
) -> DataFrame:
    strips_for_cores = 3 * round_up_to_core_multiple(left.sparkSession, 1) // left_count
    num_strips = max(math.ceil(right_count / STRIP_BLOCKS), strips_for_cores)
    right_df = right.selectExpr("block as right_block", "vectors as `right`").coalesce(
        num_strips
    )
    left_df = left.toDF("left_block", "left", "pairs")
    return right_df.crossJoin(left_df.hint("shuffle_replicate_nl"))


_BLOCKS = "block int, vectors binary, pairs binary"


def _stored(vectors: Vectors, count: int) -> DataFrame:
    """Materialize one row and one partition per block, reusing stored blocks if available."""

    def pack_block(key: tuple, rows: pa.Table) -> pa.Table:
        return _build_block_row(key[0].as_py(), rows.drop("block"), None)

    if count not in vectors.stored_blocks:
        blocks_df = _by_block(vectors.rows, count).applyInArrow(pack_block, _BLOCKS)
        vectors.stored_blocks[count] = materialize(blocks_df)
    return vectors.stored_blocks[count]


def _split_into_blocks(vectors: Vectors, count: int) -> DataFrame:
    """Split single-part vectors into blocks, without a shuffle if their partitions are small.

    A vector can belong to any right block, so these blocks need neither a shuffle nor block ids.
    """
    max_entries = grid.BLOCK_ENTRIES
    max_rows = grid.BLOCK_VECTORS

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_vectors(batches, max_entries, max_rows):
            yield from _build_block_row(None, block, None).to_batches()

    if count in vectors.stored_blocks:
        return vectors.stored_blocks[count]
    if None not in vectors.stored_blocks:
        if vectors.rows.rdd.getNumPartitions() * STRIP_BLOCKS < count:
            return _stored(vectors, count)
        set_default_batch_size(vectors.rows.sparkSession)
        coalesced_df = vectors.rows.coalesce(math.ceil(count / CUT_BLOCKS))
        blocks_df = coalesced_df.mapInArrow(
            lambda batches: with_memory_release(pack_blocks(batches)), _BLOCKS
        )
        vectors.stored_blocks[None] = materialize(blocks_df)
    return vectors.stored_blocks[None]


def _rebatch_vectors(
    batches: Iterator[pa.RecordBatch], entries: int, rows: int
) -> Iterator[pa.Table]:
    """Rebatch vectors into tables, flushing once the entry or row limit is reached."""
    buffer, buffered_entries, buffered_rows = [], 0, 0
    for batch in batches:
        while len(batch):
            running_totals = (
                buffered_entries + batch["indices"].value_lengths().to_numpy().cumsum()
            )
            num_rows = min(
                int(np.searchsorted(running_totals, entries)) + 1,
                rows - buffered_rows,
                len(batch),
            )
            buffer.append(batch.slice(0, num_rows))
            buffered_entries = running_totals[num_rows - 1]
            buffered_rows = buffered_rows + num_rows
            batch = batch[num_rows:]
            if buffered_entries >= entries or buffered_rows == rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_entries, buffered_rows = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_blocks_with_pairs(
    vectors: Vectors, count: int, pairs: DataFrame
) -> DataFrame:
    def pack_block(key: tuple, rows: pa.Table, block_pairs: pa.Table) -> pa.Table:
        return _build_block_row(
            key[0].as_py(), rows.drop("block"), block_pairs.drop("block")
        )

    cogrouped = _by_block(vectors.rows, count).cogroup(
        _by_block(pairs.dropna(subset="partner"), count)
    )
    return materialize(cogrouped.applyInArrow(pack_block, _BLOCKS))


def _by_block(rows: DataFrame, count: int) -> GroupedData:
    aliased_cols = [F.col(name).alias(name) for name in rows.columns]
    sharded_df = rows.select(
        *aliased_cols, hash_shard(F.col("id").cast("long"), count).alias("block")
    )
    return sharded_df.repartitionById(count, "block").groupBy("block")


def _build_block_row(
    block_id: int | None, rows: pa.Table, pairs: pa.Table | None
) -> pa.Table:
    schema = pa.schema(
        {"block": pa.int32(), "vectors": pa.binary(), "pairs": pa.binary()}
    )
    if not len(rows):
        return schema.empty_table()
    vectors = merge_vector_parts(rows)
    indices = vectors["indices"].combine_chunks()
    encoded_indices = pa.ListArray.from_arrays(
        indices.offsets, indices.values.dictionary_encode()
    )
    vectors = vectors.drop("indices").append_column("indices", encoded_indices)
    serialized_pairs = (
        None if pairs is None else _serialize_table(pairs.sort_by("partner"))
    )
    return pa.table(
        [[block_id], [_serialize_table(vectors)], [serialized_pairs]], schema=schema
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: pa.BinaryScalar) -> pa.Table:
    # The data is 8-byte aligned within a batch, so NumPy can use it without copying.
    return pa.ipc.open_stream(serialized.as_buffer()).read_all()


def _filter_pairs_by_partner(pairs: pa.Table, right: pa.Table) -> pa.Table:
    """Return the pairs whose partner is in ``right``. ``pairs`` must be sorted by partner."""
    partner_ids = pairs["partner"].to_numpy()
    right_ids = right["id"].to_numpy()
    starts, ends = (
        np.searchsorted(partner_ids, right_ids, side) for side in ("left", "right")
    )
    return pairs.take(spans(starts, ends - starts))
