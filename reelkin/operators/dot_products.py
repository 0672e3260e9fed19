"""Blocked dot products between two tables of sparse vectors, reduced within each task.

Joining two entry tables on their index shuffles one row per pair of vectors sharing an index, and
a frequent index skews most of those rows onto one key. This module instead hash-partitions whole
vectors by id into blocks of bounded size. A task multiplies a pair of blocks (a tile) and returns
only the requested result: the top k pairs, the pairs above a threshold, or a count. Tile sizes are
uniform regardless of index frequency or the number of duplicate vectors. With few blocks, they are
shuffled to their tiles; with many, they are written once and read in strips.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.functions.ordering import SCORE_DECIMALS, order_by_score_desc
from reelkin.operators import ranking, strips, tiles
from reelkin.operators.grid import Grid, triangle_block_count
from reelkin.operators.ranking import rank_rows, top_k_per_group
from reelkin.operators.tiles import Merger, PairRule, Reducer, TileRules
from reelkin.operators.vectors import Vectors
from reelkin.sources.scratch import materialize
from reelkin.session import MAX_TASKS, round_up_to_core_multiple

# Number of runs (batches of left vectors) per task. A task sorts the pairs of one run at a time.
RUNS_PER_TASK = 8

# Number of block distances in the first pass of a multi-pass search, and the growth per pass.
PASS_GROWTH = 5

_PAIRS_SCHEMA = "left_id bigint, right_id bigint, dot double"


@dataclass(frozen=True)
class DotProducts:
    """Builder for filtering and reducing the pairwise dot products of left and right vectors.

    If ``right`` is None, the left vectors are self-joined and each pair is compared once.

    If the vectors have a ``group`` column, they are only compared within a group, each group is
    tiled according to its own size, and results are reported per group.
    """

    left: Vectors
    right: Vectors | None = None
    pairs: DataFrame | None = None
    rules: TileRules = TileRules()

    def __post_init__(self) -> None:
        if self.pairs is not None and (self.right is None or self._group):
            raise ValueError("pairs can be listed only between two ungrouped sides")

    def without_self(self) -> "DotProducts":
        """Exclude pairs whose left and right ids are equal."""
        return replace(self, rules=self.rules._replace(skip_self=True))

    def with_exact_zeros(self) -> "DotProducts":
        """Report 0 when positive and negative terms cancel to within floating-point error."""
        return replace(self, rules=self.rules._replace(exact_zeros=True))

    def first_meeting_only(self) -> "DotProducts":
        """Subtract 1 for each value that two vectors' ``met`` columns have in common."""
        return replace(self, rules=self.rules._replace(penalize_met=True))

    def skipping(self, pairs: DataFrame) -> "DotProducts":
        """Exclude the pairs in a two-column (left id, right id) DataFrame."""
        return self._listing(pairs.select("*", F.lit(0.0)), "skip")

    def only(self, pairs: DataFrame) -> "DotProducts":
        """Keep only the pairs in a two-column (left id, right id) DataFrame."""
        return self._listing(pairs.select("*", F.lit(0.0)), "only")

    def discounting(self, contributions: DataFrame) -> "DotProducts":
        """Subtract each left vector's contribution from right vectors that are sums including it.

        ``contributions`` has three columns (left id, right id, weight in the sum).
        """
        return self._listing(contributions, "discount")

    def above(self, bound: float = 0.0) -> DataFrame:
        """Return ``(left_id, right_id, dot)`` for all pairs whose dot product exceeds ``bound``."""
        return self._reduce(
            partial(tiles.pairs_above, bound=bound), _PAIRS_SCHEMA, lists_pairs=True
        )

    def sharing_a_tag(self, bound: float) -> DataFrame:
        """Like :meth:`above`, but restricted to pairs whose ``tags`` arrays overlap."""
        return self._reduce(
            partial(tiles.tagged_pairs, bound=bound), _PAIRS_SCHEMA, lists_pairs=True
        )

    def ranked(self, bound: float = -math.inf) -> DataFrame:
        """Return ``(left_id, right_id, dot, rank)`` for pairs above ``bound``. Requires ``right``.

        If one task can sort all pairs of a left vector, the raw dot products are shuffled in runs
        of a few left vectors and only expanded into rows after sorting.
        """
        n_left = self.left.row_count
        n_right = self.right.row_count
        if (
            self._group
            or self.rules.listed == "only"
            or n_right > ranking.MAX_ROWS_PER_TASK
        ):
            keys = [*self._group, "left_id"]
            order = order_by_score_desc("dot", "right_id")
            return rank_rows(self.above(bound), keys, order, largest_group=n_right)
        min_tasks = n_left * n_right / (RUNS_PER_TASK * ranking.MAX_ROWS_PER_TASK)
        n_tasks = round_up_to_core_multiple(self.left.rows.sparkSession, min_tasks)
        reducer = partial(
            tiles.dense_runs, length=max(1, n_left // (RUNS_PER_TASK * n_tasks))
        )
        schema_ddl = "run bigint, left_ids binary, right_ids binary, dots binary"
        return (
            self._reduce(reducer, schema_ddl, lists_pairs=True)
            .repartition(min(n_tasks, MAX_TASKS), "run")
            .groupBy("run")
            .applyInArrow(
                tiles.make_run_ranker(bound, SCORE_DECIMALS),
                f"{_PAIRS_SCHEMA}, rank bigint",
            )
        )

    def shortlist(
        self, k: int | str, bound: float = 0.0, places: int = SCORE_DECIMALS
    ) -> DataFrame:
        """Return unranked candidates above ``bound``, including each left vector's top ``k``."""
        reducer = tiles.best_of_both if self.right is None else tiles.best_per_left
        reducer = partial(reducer, k=k, bound=bound, places=places)
        merger = partial(tiles.merge_best, k=k, places=places)
        if self.right is None and not Grid.plan(self.left, None).copies_little(
            self.left, None
        ):
            return self._shortlist_in_passes(reducer, merger, k, places)
        return self._reduce(reducer, _PAIRS_SCHEMA, merger)

    def best(
        self, k: int | str, bound: float = 0.0, places: int = SCORE_DECIMALS
    ) -> DataFrame:
        """Return ``(left_id, right_id, dot, rank)`` for the top ``k`` pairs per left vector.

        If ``right`` is set, ``k`` may be the name of a column of the left vectors.
        """
        candidates = self.shortlist(k, bound, places)
        keys = [*self._group, "left_id"]
        order = order_by_score_desc("dot", "right_id", places)
        if isinstance(k, int):
            return top_k_per_group(candidates, keys, order, k)
        return (
            rank_rows(candidates, keys, order, largest_group=self.right.row_count)
            .join(self._left_columns(k), keys)
            .where(F.col("rank") <= F.col(k))
            .select(*candidates.columns, F.col("rank").cast("int"))
        )

    def best_per_right(self, k: int) -> DataFrame:
        """Return the top ``k`` positive ``(left_id, right_id, dot, rank)`` per right vector."""
        reducer = partial(tiles.best_per_right, k=k, bound=0.0, places=SCORE_DECIMALS)
        candidates = self._reduce(reducer, _PAIRS_SCHEMA)
        return top_k_per_group(
            candidates,
            [*self._group, "right_id"],
            order_by_score_desc("dot", "left_id"),
            k,
        )

    def best_per_tag(self, k: int) -> DataFrame:
        """Return the top ``k`` ``(left_id, tag, right_id, dot, rank)`` per left vector and tag.

        Both sides need a ``tags`` column. Only right vectors with the same tag are considered, and
        a positive dot product is multiplied by that tag's entry in their ``weights`` column.
        """
        reducer = partial(tiles.best_per_tag, k=k, places=SCORE_DECIMALS)
        candidates = self._reduce(
            reducer, "left_id bigint, tag bigint, right_id bigint, dot double"
        )
        return top_k_per_group(
            candidates, ["left_id", "tag"], order_by_score_desc("dot", "right_id"), k
        )

    def tally(self) -> DataFrame:
        """Count and sum positive dot products per left vector, as ``(left_id, matches, total)``.

        If the left vectors have ``mark`` and ``mark_id`` columns, only pairs that rank ahead of
        that dot product and right id are counted. Vectors with no matches may be omitted.
        """
        keys = [*self._group, "left_id"]
        schema_ddl = "left_id bigint, matches bigint, dot double"
        partial_totals = self._reduce(
            partial(tiles.tally, places=SCORE_DECIMALS), schema_ddl
        )
        return partial_totals.groupBy(keys).agg(
            F.sum("matches").alias("matches"), F.sum("dot").alias("total")
        )

    def count_above(self, bounds: Sequence[float]) -> DataFrame:
        """Count the pairs above each of the non-negative ``bounds``, as ``(position, pairs)``."""
        reducer = partial(tiles.count_above, bounds=bounds)
        counts = self._reduce(reducer, "position bigint, pairs bigint")
        return counts.groupBy("position").agg(F.sum("pairs").alias("pairs"))

    def links(self, bound: float) -> DataFrame:
        """Return ``(left_id, right_id)`` edges with the connectivity of all pairs above ``bound``.

        Each tile emits a spanning forest, so a cluster of near-duplicate vectors produces one edge
        per vector per tile rather than one per pair.
        """
        reducer = partial(tiles.spanning_links, bound=bound)
        return self._reduce(
            reducer, "left_id bigint, right_id bigint", tiles.merge_links
        )

    @property
    def _group(self) -> list[str]:
        return ["group"] if "group" in self.left.rows.columns else []

    def _listing(self, pairs: DataFrame, rule: PairRule) -> "DotProducts":
        renamed_pairs = pairs.toDF("id", "partner", "weight")
        return replace(
            self, pairs=renamed_pairs, rules=self.rules._replace(listed=rule)
        )

    def _left_columns(self, *names: str) -> DataFrame:
        return self.left.rows.select(
            *self._group, F.col("id").alias("left_id"), *names
        ).distinct()

    def _shortlist_in_passes(
        self, reducer: Reducer, merger: Merger, k: int, places: int
    ) -> DataFrame:
        """Compare all pairs in progressively larger passes, pruning with the running top ``k``.

        A tile emits only the pairs that can still enter a vector's top ``k``, rather than ``k``
        pairs for every vector.
        """
        vectors = self.left
        distances = range(PASS_GROWTH)
        top_k = None
        schema = StructType.fromDDL(_PAIRS_SCHEMA)
        order = order_by_score_desc("dot", "right_id", places)
        cutoff = F.col("dot") - F.greatest(F.abs("dot"), F.lit(1.0)) * 2 * 10.0**-places
        while True:
            blocks = strips.build_triangular_tiles(vectors, distances)
            candidates = strips.reduce_strips(
                blocks, self.rules, reducer, merger, schema
            )
            candidates = (
                candidates if top_k is None else candidates.union(top_k.drop("rank"))
            )
            if distances.stop > triangle_block_count(vectors) // 2:
                return candidates
            top_k = materialize(top_k_per_group(candidates, ["left_id"], order, k))
            cutoffs = (
                top_k.where(F.col("rank") == k)
                .select("left_id", cutoff)
                .toDF("id", "floor")
            )
            rows = self.left.rows.join(cutoffs, "id", "left").fillna(
                {"floor": -math.inf}
            )
            vectors = replace(self.left, rows=rows)
            distances = range(distances.stop, distances.stop * PASS_GROWTH)

    def _reduce(
        self,
        reducer: Reducer,
        schema_ddl: str,
        merger: Merger | None = None,
        lists_pairs: bool = False,
    ) -> DataFrame:
        grid = Grid.plan(
            self.left, self.right, lists_pairs and self.rules.listed != "only"
        )
        if not grid.copies_little(self.left, self.right):
            if self.right is None:
                blocks = strips.build_triangular_tiles(self.left)
            else:
                blocks = strips.build_rectangular_tiles(
                    self.left, self.right, self.pairs
                )
            schema = StructType.fromDDL(schema_ddl)
            return strips.reduce_strips(blocks, self.rules, reducer, merger, schema)
        schema = StructType.fromDDL(f"group bigint, {schema_ddl}")
        tile_fn = tiles.make_tile_function(
            reducer, self.rules, self.right is None, to_arrow_schema(schema)
        )
        reduced = grid.tiles(self.left, self.right, self.pairs).applyInArrow(
            tile_fn, schema
        )
        return reduced if self._group else reduced.drop("group")
