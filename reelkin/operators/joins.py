"""Join large tables to lookup tables of known size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 1_000_000
# Keys with more rows than this are hot keys, whose rows are not shuffled into one partition.
HOT_ROWS = 500


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its maximum row count is within the limit.

    Broadcasting avoids shuffling the large side of the join, including its hot keys. Above the
    limit both sides are shuffled, and adaptive query execution splits the skewed partitions.
    """
    return F.broadcast(lookup) if max_rows <= BROADCAST_ROWS else lookup


def with_group_totals(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add aggregates grouped by a non-null key to each row of a materialized table.

    Totals for hot keys are pre-aggregated and broadcast, so their rows are not shuffled.
    The hot key threshold scales with the row count, so those totals always fit in a broadcast.
    """
    hot_threshold = max(HOT_ROWS, rows.count() // max(BROADCAST_ROWS, 1))
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    key_totals = rows.groupBy(key).agg(*agg_exprs, F.count("*").alias("_rows"))
    hot_totals = (
        key_totals.filter(F.col("_rows") > hot_threshold).drop("_rows").toArrow()
    )
    window_exprs = {
        name: total.over(Window.partitionBy(key)) for name, total in totals.items()
    }
    if not hot_totals.num_rows:
        return rows.withColumns(window_exprs)
    hot_lookup = F.broadcast(rows.sparkSession.createDataFrame(hot_totals))
    unskewed_rows = rows.join(hot_lookup, key, "left_anti").withColumns(window_exprs)
    return unskewed_rows.unionByName(rows.join(hot_lookup, key))
