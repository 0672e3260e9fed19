"""Weighted sums of sparse vectors, per target."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_shard
from reelkin.functions.ordering import SCORE_DECIMALS
from reelkin.operators.blocks import (
    DenseChunk,
    add_products,
    top_k_cells,
    build_block,
    nonzero_2d,
    coalesce_batches,
    find_positions,
    with_memory_release,
    steps,
)
from reelkin.operators.vectors import ROWS_SCHEMA, Vectors
from reelkin.session import MAX_TASKS, round_up_to_core_multiple, set_default_batch_size
from reelkin.sources.scratch import materialize

# Number of accumulator cells that one task holds in memory (128 MB).
SUM_CELLS = 1 << 24
# Number of vector entries streamed through one task (256 MB).
SHARD_ENTRIES = 1 << 24
# Number of entries that one task fetches to materialize terms or merge partial sums (32 MB).
FETCHED_ENTRIES = 1 << 21
# Minimum number of entries per shard when adding shards to use idle cores.
LEAST_SHARD_ENTRIES = 1 << 18
# Up to this many blocks and targets, it is cheap enough to reread every stored shard per block.
REREAD_BLOCKS, REREAD_TARGETS = 48, 1 << 17
# Minimum batch size for adding terms, since each batch may have to resize the accumulator.
TERM_BYTES = 1 << 23

_Selector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def sum_vectors(
    weights: DataFrame,
    vectors: Vectors,
    target_count: int,
    *,
    top: int | None = None,
    above: float | None = None,
    path: str | None = None,
) -> Vectors:
    """Sum ``weight * vector`` per target, given ``weights`` with columns (target, id, weight).

    A join and a grouped sum would shuffle one row per weight and vector entry. Instead, targets
    are hashed into blocks whose sums fit in memory, ids are hashed into shards, and each task adds
    one shard to one block. This handles skew: a target with a third of all weights is spread over
    all shards, and a similarly frequent id over all blocks. Each vector is replicated once per
    block, so the block count is capped at twice what memory requires. ``target_count`` is used
    only for this sizing. When many vectors would be replicated to only a few blocks, the blocks
    read the same materialized shards instead.

    Each final sum keeps its non-zero entries, or only its ``top`` positive entries, or only those
    ``above`` a threshold. If ``path`` is given, the sums are written there.
    """
    spark = weights.sparkSession
    num_parts = vectors.parts
    set_default_batch_size(spark)
    num_cells = target_count * min(vectors.dimension / num_parts, vectors.entry_count)
    num_blocks = max(1, math.ceil(num_cells / SUM_CELLS))
    num_blocks = min(round_up_to_core_multiple(spark, num_blocks), 2 * num_blocks)
    selector = partial(_select_cells, top=top, above=above)

    weights = weights.toDF("target", "id", "weight").withColumn(
        "block", hash_shard("target", num_blocks)
    )
    shards_for_cores = round_up_to_core_multiple(spark, 1) // (num_blocks * num_parts)
    num_shards = max(
        1, min(shards_for_cores, vectors.entry_count // LEAST_SHARD_ENTRIES)
    )
    can_reread = (
        num_parts == 1
        and 1 < num_blocks <= REREAD_BLOCKS
        and target_count <= REREAD_TARGETS
    )
    if can_reread and vectors.entry_count * num_blocks > SHARD_ENTRIES:
        num_shards = max(num_shards, math.ceil(vectors.entry_count / SHARD_ENTRIES))
        sums_df = _sum_stored(
            weights,
            vectors,
            num_blocks,
            num_shards,
            selector if num_shards == 1 else _select_cells,
        )
    else:
        block_weights_df = _group_weights_by_block(weights.repartition("id", "block"))
        if vectors.entry_count > SHARD_ENTRIES:
            block_weights_df = materialize(block_weights_df)
            max_block_ids = (
                block_weights_df.groupBy("block").count().agg(F.max("count")).first()[0]
                or 1
            )
            max_block_entries = max_block_ids * vectors.entry_count / vectors.row_count
            num_shards = max(num_shards, math.ceil(max_block_entries / SHARD_ENTRIES))
        terms_df = block_weights_df.join(vectors.rows, "id")
        tile_id = F.col("block").cast("long") * num_shards + hash_shard(
            "id", num_shards
        )
        sums_df = _sum_tiles(
            terms_df,
            tile_id,
            num_blocks * num_shards,
            vectors,
            selector if num_shards == 1 else _select_cells,
        )
    if num_shards == 1:
        return vectors.with_rows(sums_df, path)

    partial_sums_df = sums_df.selectExpr(
        "*", "array(id) as targets", "array(1d) as weights"
    )
    num_merge_tiles = round_up_to_core_multiple(
        spark, max(num_blocks, num_cells * num_shards / FETCHED_ENTRIES)
    )
    merged_df = _sum_tiles(
        partial_sums_df,
        hash_shard("id", num_merge_tiles),
        num_merge_tiles,
        vectors,
        selector,
    )
    return vectors.with_rows(merged_df, path)


def _group_weights_by_block(weights: DataFrame) -> DataFrame:
    """Group weights into one ``(id, block, targets, weights)`` row per vector and block."""
    target_weight = F.struct("target", "weight").cast(
        "struct<target: bigint, weight: double>"
    )
    return (
        weights.groupBy("id", "block")
        .agg(F.collect_list(target_weight).alias("uses"))
        .selectExpr("id", "block", "uses.target as targets", "uses.weight as weights")
    )


def _sum_stored(
    weights: DataFrame, vectors: Vectors, blocks: int, shards: int, keep: _Selector
) -> DataFrame:
    """Materialize each vector once with its weights, then sum each shard in one task per block."""
    spark = weights.sparkSession
    # A vector has about as many weights as entries, and both are fetched.
    num_tasks = round_up_to_core_multiple(
        spark, 2 * vectors.entry_count / FETCHED_ENTRIES
    )
    num_partitions = shards * max(4, math.ceil(num_tasks / shards))
    weights_by_block = F.expr(
        "map_from_entries(collect_list((block, (targets, weights)))) as uses"
    )
    block_weights_df = (
        _group_weights_by_block(weights.repartition(num_partitions, "id"))
        .groupBy("id")
        .agg(weights_by_block)
    )
    terms_df = materialize(
        block_weights_df.join(
            vectors.rows.repartition(num_partitions, "id").hint("merge"), "id"
        )
    )
    block_ids_df = spark.range(blocks, numPartitions=blocks).selectExpr(
        "int(id) as block"
    )
    return (
        terms_df.coalesce(shards)
        .crossJoin(block_ids_df.hint("shuffle_replicate_nl"))
        .withColumn("use", F.try_element_at("uses", F.col("block")))
        .filter(F.col("use").isNotNull())
        .select("part", "use.targets", "use.weights", "indices", "values")
        .mapInArrow(
            lambda batches: with_memory_release(_accumulate(batches, keep)), ROWS_SCHEMA
        )
    )


def _sum_tiles(
    terms: DataFrame, tile: Column, tiles: int, vectors: Vectors, keep: _Selector
) -> DataFrame:
    """Sum the terms of each tile. A task processes several tiles if they are known to be small."""

    def sum_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return with_memory_release(_accumulate(batches, keep))

    estimated_tasks = (
        tiles * vectors.parts * min(1, vectors.entry_count / SHARD_ENTRIES)
    )
    num_tasks = min(
        round_up_to_core_multiple(terms.sparkSession, estimated_tasks), MAX_TASKS
    )
    tile_id = tile.cast("long") * vectors.parts + F.col("part")
    return (
        terms.select(
            tile_id.alias("tile"), "part", "targets", "weights", "indices", "values"
        )
        .selectExpr("*", f"int(tile % {num_tasks}) as task")
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(sum_tile, ROWS_SCHEMA)
    )


def _select_cells(
    sums: np.ndarray, top: int | None = None, above: float | None = None
) -> tuple[np.ndarray, np.ndarray]:
    if top is not None:
        return top_k_cells(sums, np.full(len(sums), top), above or 0.0, SCORE_DECIMALS)
    return nonzero_2d(sums != 0 if above is None else sums > above)


def _accumulate(
    batches: Iterator[pa.RecordBatch], keep: _Selector
) -> Iterator[pa.RecordBatch]:
    empty_ids = np.empty(0, np.int64)
    sums = DenseChunk(0, empty_ids, empty_ids, np.zeros((0, 0)))
    part = 0
    for batch in coalesce_batches(batches, TERM_BYTES):
        part = batch["part"][0].as_py()
        source_ids = np.arange(batch.num_rows)
        weights = (
            build_block(source_ids, batch["targets"], batch["weights"])
            .transposed()
            .sorted_by_row()
        )
        vectors = build_block(source_ids, batch["indices"], batch["values"])
        sums = _expand_accumulator(sums, weights.row_ids, vectors.col_ids)
        weights = weights._replace(
            rows=find_positions(sums.row_ids, weights.row_ids)[weights.rows]
        )
        vectors = vectors._replace(
            cols=find_positions(sums.col_ids, vectors.col_ids)[vectors.cols]
        )
        row_starts = vectors.row_starts()
        for start, end in steps(np.diff(row_starts)[weights.cols]):
            add_products(
                sums.values, weights.take(slice(start, end)), vectors, row_starts
            )

    for start, end in steps(np.full(len(sums.row_ids), len(sums.col_ids))):
        values = sums.values[start:end]
        rows, cols = keep(values)
        offsets = np.searchsorted(rows, np.arange(end - start + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "id": sums.row_ids[start:end],
                "part": np.full(end - start, part, np.int32),
                "indices": pa.ListArray.from_arrays(offsets, sums.col_ids[cols]),
                "values": pa.ListArray.from_arrays(offsets, values[rows, cols]),
            }
        )


def _expand_accumulator(
    sums: DenseChunk, row_ids: np.ndarray, col_ids: np.ndarray
) -> DenseChunk:
    """Expand the accumulator to cover any new row and column ids, preserving existing sums.

    The array is resized in place to avoid holding two copies, so no view of it may be in use.
    """
    row_ids = np.union1d(sums.row_ids, row_ids)
    col_ids = np.union1d(sums.col_ids, col_ids)
    if sums.values.shape == (len(row_ids), len(col_ids)):
        return sums
    rows = find_positions(row_ids, sums.row_ids)
    cols = find_positions(col_ids, sums.col_ids)
    values = sums.values
    values.resize((len(row_ids), len(col_ids)), refcheck=False)
    old_view = values.reshape(-1)[: len(rows) * len(cols)].reshape(len(rows), len(cols))
    # Cells only move to higher offsets, so copy in reverse to avoid overwriting unmoved ones.
    for start, end in reversed(list(steps(np.full(len(rows), len(cols))))):
        chunk = old_view[start:end].copy()
        old_view[start:end] = 0
        values[np.ix_(rows[start:end], cols)] = chunk
    return DenseChunk(0, row_ids, col_ids, values)
