"""Partition vectors into blocks of bounded size and shuffle pairs of blocks into tiles."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.vectors import Vectors
from reelkin.session import MAX_TASKS, round_up_to_core_multiple
from reelkin.sources.scratch import materialize_with_metrics

# Target size of one side of a tile, in entries (16 MB) and in vectors. A task needs several times
# that much memory during multiplication.
BLOCK_ENTRIES = 1 << 20
BLOCK_VECTORS = 1 << 14
# Target maximum number of output pairs per tile (256 MB).
LISTED_PAIRS = 1 << 23
# Vectors in the same group overlap far more than others do, so they use smaller blocks.
GROUP_BLOCK_VECTORS = 1 << 11
HOT_TILES_PER_TASK = 32
# Maximum number of blocks one task writes when replicating vectors to their tiles.
COPIES_PER_TASK = 32
# Replication is considered cheap up to twice the input size plus this many blocks.
SPARE_BLOCKS = 8


@dataclass(frozen=True)
class Grid:
    """A tiling plan. ``annotate`` adds ``group`` and its ``left_blocks`` and ``right_blocks``."""

    annotate: Callable[[DataFrame], DataFrame]
    tasks: int
    left_copies: int = 1
    right_copies: int = 1

    @classmethod
    def plan(
        cls, left: Vectors, right: Vectors | None, lists_pairs: bool = False
    ) -> "Grid":
        """Plan a grid with the fewest blocks that fit in memory and still use every core.

        Set ``lists_pairs`` if a tile may emit all of its pairs, so that its output fits as well.
        """
        if "group" in left.rows.columns:
            return cls._per_group(left, right)
        max_pairs = LISTED_PAIRS if lists_pairs else math.inf
        if right is None:
            n_rows = n_cols = triangle_block_count(left, max_pairs)
            # Small triangular grids are sized for two task waves, which balances better than one.
            n_tasks = math.comb(n_rows + 1, 2) / 2
        else:
            n_rows, n_cols = _rectangle_block_counts(left, right, max_pairs)
            n_tasks = n_rows * n_cols
        grid_exprs = [
            "0L as group",
            f"{n_rows} as left_blocks",
            f"{n_cols} as right_blocks",
        ]
        n_tasks = min(
            round_up_to_core_multiple(left.rows.sparkSession, n_tasks), MAX_TASKS
        )
        return cls(lambda df: df.selectExpr("*", *grid_exprs), n_tasks, n_cols, n_rows)

    @classmethod
    def _per_group(cls, left: Vectors, right: Vectors | None) -> "Grid":
        """Plan one tile per group, splitting skewed groups into as many tiles as needed."""
        counts = _blocks_per_group(left, "left_blocks")
        if right is None:
            counts = counts.withColumn("right_blocks", F.col("left_blocks"))
        else:
            right_counts = _blocks_per_group(right, "right_blocks")
            counts = counts.join(right_counts, "group", "full").fillna(1)
        tile_count = F.expr("bigint(left_blocks) * right_blocks")
        skewed, metrics = materialize_with_metrics(
            counts.where(tile_count > 1), groups=F.count("*"), tiles=F.sum(tile_count)
        )
        skewed = broadcast_if_small(skewed, metrics["groups"])

        def add_block_counts(df: DataFrame) -> DataFrame:
            return df.join(skewed, "group", "left").fillna(
                1, ["left_blocks", "right_blocks"]
            )

        base_tasks = sum(block_count(side) for side in (left, right) if side)
        n_tasks = base_tasks + metrics["tiles"] / HOT_TILES_PER_TASK
        return cls(
            add_block_counts,
            min(round_up_to_core_multiple(skewed.sparkSession, n_tasks), MAX_TASKS),
        )

    def copies_little(self, left: Vectors, right: Vectors | None) -> bool:
        """Return whether the shuffle volume of :meth:`tiles` is within the replication budget."""
        sides = (left, self.left_copies), (right, self.right_copies)
        excess = sum(
            (side.entry_count + side.row_count) * (n - 2) for side, n in sides if side
        )
        return excess <= SPARE_BLOCKS * BLOCK_ENTRIES

    def tiles(
        self, left: Vectors, right: Vectors | None, pairs: DataFrame | None
    ) -> PandasCogroupedOps:
        """Replicate each vector to its block's tiles and route each row of ``pairs`` to one tile.

        If ``right`` is None, only the tiles on and above the diagonal are built, and each block is
        sent to its diagonal tile just once, as the left side.
        """
        if right is None:
            right_range = ("left_block", "right_blocks")
            left_range = (0, "right_block")
            tile_offset = "bigint(right_block) * (right_block + 1) div 2"
        else:
            right_range = (0, "right_blocks")
            left_range = (0, "left_blocks")
            tile_offset = "bigint(right_block) * left_blocks"

        left_rows = self._in_blocks(
            _repartition_for_replication(left, self.left_copies), left="id"
        )
        left_rows = left_rows.withColumn("right_block", _explode_range(*right_range))
        right_rows = self._in_blocks(
            _repartition_for_replication(right or left, self.right_copies), right="id"
        )
        right_rows = right_rows.withColumn("left_block", _explode_range(*left_range))
        if pairs is not None:
            # Use empty arrays rather than nulls: Arrow writes consecutive null lists very slowly.
            pair_rows = self._in_blocks(pairs, left="id", right="partner").selectExpr(
                "*", "array() as indices", "array() as values"
            )
            left_rows = left_rows.unionByName(pair_rows, allowMissingColumns=True)

        tile_index = f"{tile_offset} + left_block"
        return self._by_tile(left_rows, tile_index).cogroup(
            self._by_tile(right_rows, tile_index)
        )

    def _in_blocks(self, rows: DataFrame, **id_columns: str) -> DataFrame:
        """Add ``left_block``, ``right_block`` or both by hashing the id column for each side."""
        block_exprs = [
            f"int(pmod(xxhash64(bigint({column})), {side}_blocks)) as {side}_block"
            for side, column in id_columns.items()
        ]
        return self.annotate(rows).selectExpr("*", *block_exprs)

    def _by_tile(self, rows: DataFrame, tile_index: str) -> GroupedData:
        """Assign tiles to tasks round-robin. Hashing so few keys would leave some tasks idle."""
        task_expr = f"int(pmod(hash(group) + {tile_index}, {self.tasks})) as task"
        # Alias the columns to avoid ambiguous references when both sides come from one table.
        aliased = [
            f"`{name}` as `{name}`"
            for name in rows.columns
            if not name.endswith("_blocks")
        ]
        partitioned = rows.selectExpr(*aliased, task_expr).repartitionById(
            self.tasks, "task"
        )
        return partitioned.groupBy("task", "group", "left_block", "right_block")


def triangle_block_count(vectors: Vectors, max_pairs: float = math.inf) -> int:
    """Return the number of blocks for a self-join of the vectors."""
    n_cores = round_up_to_core_multiple(vectors.rows.sparkSession, 1)
    blocks_for_cores = (math.isqrt(1 + 16 * n_cores) - 1) // 2
    blocks_for_output = math.ceil(vectors.row_count / math.sqrt(max_pairs))
    return max(block_count(vectors), blocks_for_cores, blocks_for_output)


def _rectangle_block_counts(
    left: Vectors, right: Vectors, max_pairs: float
) -> tuple[int, int]:
    """Return block counts per side, splitting larger blocks so smaller ones are replicated more."""
    n_rows, n_cols = block_count(left), block_count(right)

    def left_is_larger() -> bool:
        return left.entry_count / n_rows > right.entry_count / n_cols

    while left.row_count * right.row_count > n_rows * n_cols * max_pairs:
        n_rows, n_cols = (
            (n_rows + 1, n_cols) if left_is_larger() else (n_rows, n_cols + 1)
        )
    n_tiles = round_up_to_core_multiple(left.rows.sparkSession, n_rows * n_cols)
    return (
        (n_tiles // n_cols, n_cols) if left_is_larger() else (n_rows, n_tiles // n_rows)
    )


def _repartition_for_replication(vectors: Vectors, copies: int) -> DataFrame:
    """Repartition the rows if needed to limit the number of replicas each task writes."""
    if copies <= COPIES_PER_TASK:
        return vectors.rows
    n_partitions = math.ceil(block_count(vectors) * copies / COPIES_PER_TASK)
    return vectors.rows.repartition(min(n_partitions, MAX_TASKS), "id")


def block_count(vectors: Vectors) -> int:
    """Return the minimum number of blocks needed to hold the vectors."""
    min_blocks = max(
        vectors.entry_count / BLOCK_ENTRIES, vectors.row_count / BLOCK_VECTORS
    )
    return max(1, math.ceil(min_blocks))


def _blocks_per_group(vectors: Vectors, name: str) -> DataFrame:
    min_blocks = f"greatest(sum(size(indices)) / {BLOCK_ENTRIES}, count(*) / {GROUP_BLOCK_VECTORS})"
    return vectors.rows.groupBy("group").agg(
        F.expr(f"int(ceil({min_blocks})) as {name}")
    )


def _explode_range(start: int | str, stop: int | str) -> Column:
    return F.expr(f"explode(if({start} < {stop}, sequence({start}, {stop} - 1), null))")
