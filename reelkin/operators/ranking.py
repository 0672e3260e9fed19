"""Ranking and running totals that scale to groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.sources.scratch import materialize

# Maximum number of rows from one group to sort in a single task.
MAX_ROWS_PER_TASK = 2_000_000
# Up to this rank, Spark applies the window group limit map-side, before the shuffle.
MAP_SIDE_LIMIT = 1000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in the integer column ``rank_col``."""
    if k < MAP_SIDE_LIMIT:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = df.withColumn(rank_col, row_number)
    else:
        ranked = rank_rows(df, keys, order, rank_col)
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``rank_col``."""
    return with_running_totals(df, keys, order, {rank_col: F.lit(1)}, largest_group)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: dict[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """Add inclusive cumulative sums within each group. ``order`` must have no ties.

    A group is sorted in a single task only if ``largest_group`` shows that it fits. Otherwise the
    rows are evenly range-partitioned, summed within each partition, and then offset by the totals
    of the preceding partitions.
    """

    def add_cumulative_sums(
        rows: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return rows.withColumns(
            {name: F.sum(expr).over(window) for name, expr in totals.items()}
        )

    if largest_group is not None and largest_group <= MAX_ROWS_PER_TASK:
        return add_cumulative_sums(df, *keys)

    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name) for name in totals
    ]
    join_key = F.struct(*keys, "_range").alias("_piece")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*[F.sum(expr).alias(name) for name, expr in totals.items()])
        .select(join_key, F.struct(*offset_exprs).alias("_carried"))
    )
    return (
        add_cumulative_sums(
            partitioned.select("*", join_key).join(offsets, "_piece"), "_piece"
        )
        .withColumns({name: F.col(name) + F.col("_carried")[name] for name in totals})
        .select(*df.columns, *totals)
    )
