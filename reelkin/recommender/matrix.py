"""The user-movie watch matrix and its basket representation.

The watch log is first aggregated by user and movie. Partial aggregation runs before the first
shuffle, so the downstream cost of a skewed user or movie depends only on its distinct cells.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_uniform
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.vectors import Vectors
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.sources.scratch import materialize

CELLS_SCHEMA = "user_id bigint, movie_id bigint, weight double"
CELL_KEY_COLUMNS = ["user_id", "movie_id"]
CELL_COLUMNS = [*CELL_KEY_COLUMNS, "weight"]


def filter_valid_watches(watches: DataFrame) -> DataFrame:
    """Keep watches with a non-null ``user_id`` and ``movie_id``."""
    return watches.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


def filter_timestamped_watches(watches: DataFrame) -> DataFrame:
    """Keep watches with a non-null ``user_id``, ``movie_id`` and ``watched_at``."""
    return filter_valid_watches(watches).filter(F.col("watched_at").isNotNull())


def watches_to_entries(watches: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, weight)`` with weight 1 for each valid watch."""
    key_cols = [F.col(name).cast("long") for name in CELL_KEY_COLUMNS]
    return filter_valid_watches(watches).select(*key_cols, F.lit(1.0).alias("weight"))


def build_matrix_cells(watches: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, weight)``, where the weight is the pair's watch count."""
    return (
        watches_to_entries(watches)
        .groupBy(CELL_KEY_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
    )


def write_matrix(cells: DataFrame, path: str) -> None:
    """Write matrix cells as Parquet, overwriting any existing output."""
    store_parquet(cells, path, CELLS_SCHEMA)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read matrix cells from Parquet. Fails if the path is missing."""
    return read_parquet(spark, path, CELLS_SCHEMA)


@dataclass(frozen=True)
class WatchedMatrix:
    """Materialized matrix cells with their distinct user and movie counts."""

    cells: DataFrame
    user_count: int
    movie_count: int

    @classmethod
    def from_cells(cls, cells: DataFrame) -> "WatchedMatrix":
        return cls.over(materialize(cells))

    @classmethod
    def over(cls, cells: DataFrame) -> "WatchedMatrix":
        """Build a matrix from cells that are already materialized."""
        counts = cells.agg(
            F.count_distinct("user_id"), F.count_distinct("movie_id")
        ).first()
        return cls(cells, *counts)

    def cells_of(self, users: DataFrame | None) -> DataFrame:
        """Return the cells whose ``user_id`` is in ``users``, or all cells if it is ``None``."""
        return (
            self.cells
            if users is None
            else self.cells.join(users, "user_id", "left_semi")
        )

    def with_movie_columns(self, movie_lookup: DataFrame) -> DataFrame:
        """Inner-join the cells to a lookup table with at most one row per movie in the matrix."""
        return self.cells.join(
            broadcast_if_small(movie_lookup, self.movie_count), "movie_id"
        )

    def with_user_columns(self, user_lookup: DataFrame) -> DataFrame:
        """Inner-join the cells to a lookup table with at most one row per user in the matrix."""
        return self.cells.join(
            broadcast_if_small(user_lookup, self.user_count), "user_id"
        )

    def histories(self, users: DataFrame | None = None) -> Vectors:
        """Return the matrix rows for ``users`` (all by default) as vectors indexed by movie id."""
        return Vectors.pack(self.cells_of(users).select(CELL_COLUMNS), self.movie_count)


def compute_movie_stats(cells: DataFrame) -> DataFrame:
    """Count distinct users and total watches per movie: ``(movie_id, viewers, watch_count)``."""
    return cells.groupBy("movie_id").agg(
        F.count("*").alias("viewers"), F.sum("weight").cast("long").alias("watch_count")
    )


def compute_user_stats(cells: DataFrame) -> DataFrame:
    """Count distinct movies and total watches per user: ``(user_id, movie_count, watch_count)``."""
    return cells.groupBy("user_id").agg(
        F.count("*").alias("movie_count"),
        F.sum("weight").cast("long").alias("watch_count"),
    )


def group_baskets(cells: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_ids, basket_size)`` with movies sorted ascending, including repeats.

    Only distinct movies are shuffled and collected. Repeats are expanded after aggregation.
    """
    watch_counts = F.sort_array(F.collect_list(F.struct("movie_id", "weight")))
    repeated_ids = F.transform(
        watch_counts,
        lambda cell: F.array_repeat(cell.movie_id, cell.weight.cast("int")),
    )
    return cells.groupBy("user_id").agg(
        F.flatten(repeated_ids).alias("movie_ids"),
        F.sum("weight").cast("long").alias("basket_size"),
    )


def explode_baskets(baskets: DataFrame, id_col: str = "basket_id") -> DataFrame:
    """Return ``(id_col, movie_id, weight)`` with weight 1 per non-null element of ``movie_ids``."""
    entries = baskets.select(
        id_col, F.explode("movie_ids").alias("movie_id"), F.lit(1.0).alias("weight")
    )
    return entries.filter(F.col("movie_id").isNotNull())


def baskets_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int, Sequence[int]]]
) -> DataFrame:
    """Create a ``(basket_id, movie_ids)`` DataFrame from in-memory rows."""
    schema = pa.schema({"basket_id": pa.int64(), "movie_ids": pa.list_(pa.int64())})
    baskets = [
        {"basket_id": basket_id, "movie_ids": movie_ids}
        for basket_id, movie_ids in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(baskets, schema))


def transpose(cells: DataFrame) -> DataFrame:
    """Return one sparse row ``(movie_id, user_ids, weights)`` per movie, with user ids ascending."""
    user_entry = F.struct("user_id", F.col("weight").cast("long").alias("weight"))
    movie_rows = cells.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(user_entry)).alias("row")
    )
    return movie_rows.select(
        "movie_id",
        F.col("row.user_id").alias("user_ids"),
        F.col("row.weight").alias("weights"),
    )


def compute_matrix_shape(cells: DataFrame) -> DataFrame:
    """Return one row with the matrix dimensions, treating ids as indices, and summary counts."""
    return cells.agg(
        F.try_add(F.max("user_id"), F.lit(1)).alias("num_rows"),
        F.try_add(F.max("movie_id"), F.lit(1)).alias("num_cols"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.zeroifnull(F.sum("weight")).cast("long").alias("entry_count"),
        F.count("*").alias("cell_count"),
    )


def draw_users(df: DataFrame, count: int, seed: int) -> DataFrame:
    """Uniformly sample distinct users as ``(draw, user_id)``, deterministic per user set and seed."""
    sort_keys = [hash_uniform("user_id", seed), F.col("user_id")]
    sampled_users = df.select("user_id").distinct().orderBy(sort_keys).limit(count)
    return sampled_users.select(
        F.row_number().over(Window.orderBy(sort_keys)).alias("draw"), "user_id"
    )
