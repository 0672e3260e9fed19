"""Matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008) using Spark ALS."""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_shard
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.ranking import with_running_totals
from reelkin.session import round_up_to_core_multiple, run_concurrently
from reelkin.sources.scratch import materialize, materialize_with_metrics

# Target number of observed cells per ALS block. Each block is solved in one task.
BLOCK_CELLS = 5_000_000
# Target maximum number of cells per row or column of the fitted matrix. Larger ones are salted.
STAND_IN_CELLS = 5_000_000

_SCHEMA = "id bigint, factors array<double>"


@dataclass(frozen=True)
class _Side:
    """Maps each row or column ``id`` to ``stand_ins`` consecutive salted ids ending at ``last``."""

    ids: DataFrame
    cell_count: int

    @classmethod
    def of(cls, cells: DataFrame, key: str) -> "_Side":
        counts, metrics = materialize_with_metrics(
            cells.groupBy(F.col(key).alias("id")).count(),
            ids=F.count("*"),
            cells=F.sum("count"),
        )
        shards = counts.select(
            "id", F.ceil(F.col("count") / STAND_IN_CELLS).alias("stand_ins")
        )
        totals = {"last": F.col("stand_ins")}
        id_map = materialize(
            with_running_totals(shards, [], [F.col("id")], totals, metrics["ids"])
        )
        return cls(broadcast_if_small(id_map, metrics["ids"]), metrics["cells"])

    def named(self, factors: DataFrame, rank: int) -> DataFrame:
        """Return ``(id, factors)``, averaging the factors over each original id's salted ids."""
        salted_ids = F.sequence(F.col("last") - F.col("stand_ins") + 1, F.col("last"))
        mean_factors = F.array(*[F.avg(F.col("features")[dim]) for dim in range(rank)])
        return (
            self.ids.withColumn("number", F.explode(salted_ids))
            .join(factors.withColumnRenamed("id", "number"), "number")
            .groupBy("id")
            .agg(mean_factors.alias("factors"))
        )


@dataclass(frozen=True)
class Factorization:
    """Implicit ALS weighting observed cells by ``1 + confidence * weight`` and the rest by 1."""

    rank: int = 16
    confidence: float = 10.0
    regularization: float = 0.01
    passes: int = 6
    seed: int = 42

    def fit(self, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fit (row, column, weight) cells and return the row and column ``(id, factors)`` tables.

        Spark ALS processes all cells of an id in one task, so skewed ids are salted into multiple
        shards; most ids need only one. Each shard is a random sample of the id's cells, with its
        confidence scaled by the shard count so that its fit approximates that of the unsalted id.
        """
        spark, cells = cells.sparkSession, cells.toDF("row", "column", "weight")
        rows, columns = run_concurrently(
            spark, lambda: _Side.of(cells, "row"), lambda: _Side.of(cells, "column")
        )
        if not rows.cell_count:
            return spark.createDataFrame([], _SCHEMA), spark.createDataFrame(
                [], _SCHEMA
            )

        def salt_id(key: str, other_key: str) -> Column:
            return (
                F.col(f"{key}_last") - hash_shard(other_key, F.col(f"{key}_count"))
            ).cast("int")

        shard_scale = F.col("row_count") * F.col("column_count")
        extra_weight = (1 + self.confidence * F.col("weight")) * shard_scale - 1
        ratings = (
            cells.join(rows.ids.toDF("row", "row_count", "row_last"), "row")
            .join(columns.ids.toDF("column", "column_count", "column_last"), "column")
            .select(salt_id("row", "column"), salt_id("column", "row"), extra_weight)
            .toDF("user", "item", "rating")
        )
        n_blocks = round_up_to_core_multiple(spark, rows.cell_count / BLOCK_CELLS)
        model = ALS(
            rank=self.rank,
            alpha=1.0,
            regParam=self.regularization,
            maxIter=self.passes,
            seed=self.seed,
            implicitPrefs=True,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            checkpointInterval=4,
        ).fit(ratings)
        sides = (rows, model.userFactors), (columns, model.itemFactors)
        return tuple(side.named(factors, self.rank) for side, factors in sides)
