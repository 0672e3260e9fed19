"""Sparse vector tables, with the size statistics needed to plan operations on them."""

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_shard
from reelkin.sources.parquet import store_parquet
from reelkin.sources.scratch import materialize, release_unused

# Target maximum number of distinct indices per row.
PART_WIDTH = 1 << 17
# Once this many entries are stored (256 MB), upstream intermediate files are worth cleaning up.
RELEASE_ENTRIES = 1 << 24
ROWS_SCHEMA = "id bigint, part int, indices array<bigint>, values array<double>"

_SQUARE = "aggregate(values, 0d, (total, entry) -> total + entry * entry)"


def _part_count(dimension: int) -> int:
    return max(1, math.ceil(dimension / PART_WIDTH))


@dataclass(frozen=True)
class Vectors:
    """Materialized sparse vectors: rows of ``(id, part, indices, values)`` plus any other columns.

    ``dimension`` is an upper bound on the number of distinct indices. A space wider than
    ``PART_WIDTH`` is hash-partitioned by index into parts, and each vector has one row per part,
    so row size does not grow with the data. ``stored_blocks`` caches the blocks built from the
    rows, keyed by block count, or by ``None`` if they were built without a shuffle.
    """

    rows: DataFrame
    dimension: int
    row_count: int
    entry_count: int
    stored_blocks: dict[int | None, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def from_rows(
        cls, rows: DataFrame, dimension: int, path: str | None = None
    ) -> "Vectors":
        """Materialize packed rows, as a table at ``path`` if given, and collect size statistics."""
        observation = Observation()
        entries_metric = F.sum(F.size("indices")).alias("entries")
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), entries_metric
        )
        stored_df = (
            materialize(observed_df)
            if path is None
            else store_parquet(observed_df, path)
        )
        row_count, entry_count = (
            observation.get.get(name) or 0 for name in ("rows", "entries")
        )
        if entry_count >= RELEASE_ENTRIES:
            release_unused(stored_df.sparkSession)
        return cls(stored_df, dimension, row_count, entry_count)

    @classmethod
    def dense(cls, arrays_df: DataFrame, length: int) -> "Vectors":
        """Build vectors from (id, array) rows holding short dense arrays of the given length."""
        layout_exprs = "0 as part", f"sequence(0L, {length - 1}L) as indices"
        return cls.from_rows(
            arrays_df.toDF("id", "values").selectExpr("*", *layout_exprs), length
        )

    @classmethod
    def pack(
        cls,
        entries_df: DataFrame,
        dimension: int,
        unit: bool = False,
        path: str | None = None,
    ) -> "Vectors":
        """Build vectors from (id, index, value) rows, which must be unique by id and index.

        Zeros are dropped, but an id that has only zeros is kept as an empty vector. If ``unit`` is
        set, all other vectors are L2-normalized.
        """
        num_parts = _part_count(dimension)
        typed_df = entries_df.toDF("id", "index", "value").selectExpr(
            "bigint(id) as id", "bigint(index) as index", "double(value) as value"
        )
        # Map-side aggregation into lists would not reduce the shuffle size, so repartition first.
        packed_df = (
            typed_df.withColumn("part", hash_shard("index", num_parts))
            .repartition("id", "part")
            .groupBy("id", "part")
            .agg(
                F.expr(
                    "sort_array(collect_list(if(value != 0, (index, value), null))) as cells"
                ),
                F.expr("sum(value * value) as square"),
            )
        )
        values_expr = "cells.value"
        if unit:
            if num_parts > 1:
                packed_df = packed_df.withColumn(
                    "square", F.sum("square").over(Window.partitionBy("id"))
                )
            values_expr = "transform(cells.value, entry -> entry / sqrt(square))"
        vectors_df = packed_df.selectExpr(
            "id", "part", "cells.index as indices", f"{values_expr} as values"
        )
        return cls.from_rows(vectors_df, dimension, path)

    @property
    def sizes(self) -> dict[str, int]:
        """The size metadata that must be saved with stored rows in order to reload them."""
        return {
            name: getattr(self, name)
            for name in ("dimension", "row_count", "entry_count")
        }

    @property
    def parts(self) -> int:
        """The number of parts into which the index space is split."""
        return _part_count(self.dimension)

    def entries(self) -> DataFrame:
        """Explode the vectors into one ``(id, index, value)`` row per stored value."""
        exploded = F.inline(F.arrays_zip("indices", "values")).alias("index", "value")
        return self.rows.select("id", exploded)

    def whole_rows(self) -> DataFrame:
        """Return one ``(id, indices, values)`` row per vector, with all its parts concatenated."""
        if self.parts == 1:
            return self.rows.select("id", "indices", "values")
        parts = F.collect_list(F.struct("indices", "values"))
        flattened_cols = [
            F.flatten(parts[name]).alias(name) for name in ("indices", "values")
        ]
        return self.rows.groupBy("id").agg(*flattened_cols)

    def lengths(self) -> DataFrame:
        """Return the L2 norm of each vector as ``(id, length)``."""
        return self.rows.groupBy("id").agg(F.expr(f"sqrt(sum({_SQUARE})) as length"))

    def at_unit_length(self) -> "Vectors":
        """Return the L2-normalized vectors, leaving empty vectors unchanged.

        Single-part vectors are normalized lazily on read, without a shuffle or a second copy.
        """
        if self.parts == 1:
            unit_values = F.aggregate(
                "values",
                F.lit(0.0),
                lambda acc, x: acc + x * x,
                lambda squared_norm: F.transform(
                    "values", lambda x: x / F.sqrt(squared_norm)
                ),
            )
            return replace(self, rows=self.rows.withColumn("values", unit_values))
        scaled_values = F.expr("transform(values, entry -> entry / sqrt(square))")
        squared_norms_df = self.rows.selectExpr(
            "*", f"sum({_SQUARE}) over (partition by id) as square"
        )
        return self.with_rows(
            squared_norms_df.withColumn("values", scaled_values).drop("square")
        )

    def pick(self, selection_df: DataFrame) -> "Vectors":
        """Join with ``selection_df`` on ``id``, returning one vector per match plus its columns."""
        return self.with_rows(self.rows.join(selection_df, "id"))

    def with_rows(self, rows: DataFrame, path: str | None = None) -> "Vectors":
        """Materialize ``rows`` as new vectors with the same dimension."""
        return Vectors.from_rows(rows, self.dimension, path)
